SELECT oid, doc, asin,
       if(json_type(doc, 'reviewerID') = 'VARCHAR', doc ->> 'reviewerID', NULL) AS reviewer_id,
       if(json_type(doc, 'reviewerName') = 'VARCHAR', doc ->> 'reviewerName', NULL) AS reviewer_name,
       if(json_type(doc, 'summary') = 'VARCHAR', doc ->> 'summary', NULL) AS title,
       if(json_type(doc, 'reviewText') = 'VARCHAR', doc ->> 'reviewText', NULL) AS body,
       if(json_type(doc, 'reviewTime') = 'VARCHAR', doc ->> 'reviewTime', NULL) AS review_time,
       CASE
           WHEN json_type(doc, 'overall') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(doc ->> 'overall' AS DOUBLE)
       END AS rating
FROM json_objects
WHERE collection_name = 'review_docs'
