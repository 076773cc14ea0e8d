SELECT id, sentence_no, pos, token, but_pos, weight, score FROM word_scores WHERE kind = 'body'
