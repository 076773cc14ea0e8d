WITH totals AS (
    SELECT asin, lower(token) AS word, count(*) AS n_hits, sum(score) AS total_score
    FROM contrast_scores
    JOIN reviews USING (id)
    WHERE asin IS NOT NULL
    GROUP BY ALL
)
SELECT asin, if(total_score > 0, 'raises', 'lowers') AS side,
       row_number() OVER (
           PARTITION BY asin, total_score > 0 ORDER BY abs(round(total_score, 9)) DESC, word
       )::INTEGER AS place,
       word, n_hits, total_score
FROM totals
WHERE round(total_score, 9) <> 0
QUALIFY place <= 3
