SELECT id, sentence_no, pos, token, cap_diff, base, v0 AS valence FROM word_scores WHERE kind = 'body'
