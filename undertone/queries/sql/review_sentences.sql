SELECT id, sentence_no, sentence FROM text_sentences WHERE kind = 'body'
