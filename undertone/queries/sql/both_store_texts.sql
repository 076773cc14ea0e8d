SELECT unnest(['body', 'title']) AS kind, struct_pack(store, key, asin) AS id, unnest([body, title]) AS text,
       ['full'] AS variants
FROM (
    SELECT 'table' AS store, id::VARCHAR AS key, asin, reviewtext AS body, title FROM reviews
    UNION ALL SELECT 'docs', oid, asin, body, title FROM typed_review_documents
)
WHERE asin IS NOT NULL
