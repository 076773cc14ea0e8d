WITH versions AS (
    SELECT NULL AS feed_no, id, title, description, polarityavg FROM products
    UNION SELECT feed_no, id, title, description, polarityavg FROM product_feed WHERE length(id) <= 20
)
SELECT id,
       first(title ORDER BY feed_no NULLS FIRST) AS title,
       first(description ORDER BY feed_no NULLS FIRST) AS description,
       last(polarityavg ORDER BY feed_no NULLS FIRST) AS polarityavg,
       count(feed_no) AS n_messages,
       CASE count(feed_no) WHEN count(*) THEN 'inserted' WHEN 0 THEN 'kept' ELSE 'updated' END AS outcome
FROM versions
GROUP BY id
