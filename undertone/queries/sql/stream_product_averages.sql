WITH latest AS (
    SELECT * FROM message_scores WHERE id IS NOT NULL QUALIFY feed_no = max(feed_no) OVER (PARTITION BY id)
)
SELECT asin, count(*) AS n_reviews, avg(polarity) AS mean_polarity
FROM latest
WHERE asin IS NOT NULL AND polarity IS NOT NULL
GROUP BY asin
