SELECT id, sentence_no, pos, token, factor_1, factor_2, factor_3 FROM word_scores WHERE kind = 'body'
