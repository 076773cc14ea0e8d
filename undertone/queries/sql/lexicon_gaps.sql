WITH corpus AS (
    SELECT id, overall FROM reviews WHERE overall BETWEEN 1 AND 5 AND id IN (SELECT id FROM review_sentences)
), words AS (
    SELECT word, count(*) AS n_reviews, avg(overall) AS mean_rating
    FROM (SELECT DISTINCT id, word FROM unlisted_words)
    JOIN corpus USING (id)
    GROUP BY word
), tested AS (
    SELECT *, round(
        (mean_rating - (SELECT avg(overall) FROM corpus)) * sqrt(n_reviews)
            / (SELECT nullif(stddev_pop(overall), 0) FROM corpus),
        6
    ) AS z
    FROM words
)
SELECT word, n_reviews, mean_rating,
       CASE WHEN z >= 3 THEN 'positive' WHEN z <= -3 THEN 'negative' ELSE 'none' END AS leaning
FROM tested
WHERE n_reviews >= 10
