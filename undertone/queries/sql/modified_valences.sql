SELECT id, sentence_no, pos, token, n_modifiers, v3 AS valence FROM word_scores WHERE kind = 'body'
