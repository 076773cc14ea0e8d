WITH written AS (
    SELECT id, sentence_no, count(expansion) AS n_slang, sum(coalesce(len(expansion), 1)) AS n_expanded
    FROM written_tokens
    WHERE kind = 'body'
    GROUP BY ALL
), kept AS (
    SELECT id, sentence_no, list(token ORDER BY pos) AS remaining FROM final_tokens WHERE kind = 'body' GROUP BY ALL
)
SELECT id, sentence_no, coalesce(remaining, []) AS tokens, n_slang::INTEGER AS n_slang,
       (n_expanded - len(tokens))::INTEGER AS n_dropped
FROM written
LEFT JOIN kept USING (id, sentence_no)
