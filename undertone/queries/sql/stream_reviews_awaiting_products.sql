WITH listings AS (
    SELECT * FROM product_feed QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at, feed_no) = 1
)
SELECT m.feed_no, m.id, asin,
       CASE
           WHEN l.id IS NULL THEN 'pending'
           WHEN l.received_at > m.received_at THEN 'waited'
           ELSE 'ready'
       END AS outcome,
       l.feed_no AS listing_no, l.title AS product_title
FROM review_messages m
LEFT JOIN listings l ON l.id = asin
WHERE asin IS NOT NULL AND asin NOT IN (SELECT id FROM products)
