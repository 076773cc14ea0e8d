WITH checked AS (
    SELECT feed_no, id, asin,
           CASE
               WHEN id IS NULL THEN 'null_id'
               WHEN length(reviewername) > 50 THEN 'name_too_long'
               WHEN length(asin) > 20 THEN 'asin_too_long'
               WHEN asin IS NOT NULL AND asin NOT IN (SELECT id FROM products) THEN 'unknown_product'
               WHEN id IN (SELECT id FROM reviews) THEN 'duplicate_id'
           END AS problem
    FROM review_messages
)
SELECT feed_no, id, asin,
       coalesce(
           problem, if(feed_no = min(feed_no) OVER (PARTITION BY id, problem), 'loaded', 'duplicate_id')
       ) AS outcome
FROM checked
