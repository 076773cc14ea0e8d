SELECT id, sentence_no, tokens FROM tokenized_sentences WHERE kind = 'body'
