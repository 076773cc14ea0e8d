-- The documents of both collections that are JSON objects.
SELECT collection_name, oid, parsed AS doc, if(json_type(parsed, 'asin') = 'VARCHAR', parsed ->> 'asin', NULL) AS asin
FROM (
    SELECT 'review_docs' AS collection_name, oid, try_cast(doc AS JSON) AS parsed FROM review_docs
    UNION ALL SELECT 'product_docs', oid, try_cast(doc AS JSON) FROM product_docs
)
WHERE json_type(parsed) = 'OBJECT'
