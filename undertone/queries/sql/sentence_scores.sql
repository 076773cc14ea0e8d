SELECT id, sentence_no, n_hits, total, score FROM scored_sentences WHERE kind = 'body'
