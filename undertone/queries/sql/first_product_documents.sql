SELECT asin, doc,
       if(json_type(doc, 'title') = 'VARCHAR', doc ->> 'title', NULL) AS title,
       if(json_type(doc, 'brand') = 'VARCHAR', doc ->> 'brand', NULL) AS brand
FROM json_objects
WHERE collection_name = 'product_docs' AND asin IS NOT NULL
QUALIFY oid = min(oid) OVER (PARTITION BY asin)
