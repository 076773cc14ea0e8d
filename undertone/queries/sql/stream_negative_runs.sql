WITH marked AS (
    SELECT asin, feed_no, polarity, round(polarity, 9) < 0 AS negative
    FROM message_scores
    WHERE asin IS NOT NULL AND polarity IS NOT NULL
), islands AS (
    SELECT *, feed_no = max(feed_no) OVER (PARTITION BY asin) AS is_last,
           row_number() OVER (PARTITION BY asin ORDER BY feed_no)
               - row_number() OVER (PARTITION BY asin, negative ORDER BY feed_no) AS island
    FROM marked
)
SELECT asin, min(feed_no) AS first_feed_no, max(feed_no) AS last_feed_no, count(*) AS n_messages,
       avg(polarity) AS mean_polarity, bool_or(is_last) AS ongoing
FROM islands
WHERE negative
GROUP BY asin, island
HAVING count(*) >= 3
