WITH keyed AS (
    SELECT 'reviews' AS table_name, id::VARCHAR AS id FROM reviews
    UNION ALL SELECT 'products', id FROM products
    UNION ALL SELECT 'review_feed', id::VARCHAR FROM review_messages
    UNION ALL SELECT collection_name, asin FROM json_objects WHERE collection_name = 'product_docs'
), unmatched AS (
    SELECT 'reviews' AS table_name, asin FROM reviews ANTI JOIN products ON products.id = asin
    UNION ALL SELECT 'review_feed', asin FROM review_messages ANTI JOIN products ON products.id = asin
    UNION ALL SELECT 'review_docs', asin FROM typed_review_documents ANTI JOIN first_product_documents USING (asin)
)
SELECT table_name, 'null_id' AS problem, '' AS key_value, count(*) AS n_rows FROM keyed WHERE id IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, 'duplicate_id', id, count(*) FROM keyed WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'unknown_product', asin, count(*) FROM unmatched WHERE asin IS NOT NULL GROUP BY ALL
