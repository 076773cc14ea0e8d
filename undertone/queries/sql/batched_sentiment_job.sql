WITH catalogued AS (
    SELECT p.id, p.title, p.description, polarity, overall FROM scored_reviews JOIN products p ON p.id = asin
)
SELECT id, title, description, avg(polarity) AS polarityavg, count(*) AS n_reviews,
       (SELECT nullif(corr(polarity, overall), 'nan') FROM catalogued WHERE isfinite(overall)) AS pearson
FROM catalogued
GROUP BY id, title, description
