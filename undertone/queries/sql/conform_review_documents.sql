SELECT oid, asin AS product_id, reviewer_id, reviewer_name, title, body, rating,
       CASE
           WHEN regexp_full_match(review_time, '\d\d? \d\d?, \d{4}') AND review_time NOT LIKE '%0000'
               THEN try_strptime(review_time, '%m %d, %Y')::DATE
       END AS reviewed_on,
       list_sort(list_filter(json_keys(doc), lambda name: name NOT IN (
           'asin', 'reviewerID', 'reviewerName', 'summary', 'reviewText', 'overall', 'reviewTime'
       ))) AS other_fields
FROM typed_review_documents
