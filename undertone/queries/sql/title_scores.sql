WITH firsts AS (
    SELECT id, sentence, n_hits, score
    FROM text_sentences
    JOIN scored_sentences USING (kind, id, sentence_no)
    WHERE kind = 'title' AND sentence_no = 0
)
SELECT id, sentence AS first_sentence, coalesce(n_hits, 0) AS n_hits, score AS title_score
FROM reviews
LEFT JOIN firsts USING (id)
