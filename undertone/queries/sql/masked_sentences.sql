SELECT id, sentence_no, masked, n_emoticons FROM tokenized_sentences WHERE kind = 'body'
