WITH firsts AS (
    SELECT * FROM version_scores QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed_no NULLS FIRST) = 1
)
SELECT asin,
       count(*) FILTER (WHERE feed_no IS NULL) AS n_before, avg(polarity) FILTER (WHERE feed_no IS NULL) AS mean_before,
       count(*) AS n_reviews, avg(polarity) AS mean_polarity
FROM firsts
WHERE asin IS NOT NULL AND polarity IS NOT NULL
GROUP BY asin
