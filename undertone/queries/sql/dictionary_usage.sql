WITH uses AS (
    SELECT 'emoticons' AS file_name, piece AS token, kind, id FROM sentence_pieces
    UNION ALL SELECT 'slang', token, kind, id FROM written_tokens
    UNION ALL SELECT 'lexicon', word, kind, id FROM word_scores
    UNION ALL SELECT unnest(['modifiers', 'negators']), word, kind, id FROM final_tokens
)
SELECT file_name, token, count(id) AS n_uses, count(DISTINCT id) AS n_reviews
FROM dictionary_load_job
LEFT JOIN (SELECT * FROM uses WHERE kind = 'body') USING (file_name, token)
GROUP BY ALL
