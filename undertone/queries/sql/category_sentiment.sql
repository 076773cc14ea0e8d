WITH paths AS (
    SELECT asin, unnest(json_extract(doc, '$.categories[*]')) AS path FROM first_product_documents
), named AS (
    SELECT asin, json_extract_string(path, '$[*]') AS names,
           unnest(range(1, json_array_length(path)::BIGINT + 1)) AS depth
    FROM paths
    WHERE list_distinct(json_type(path, '$[*]')) = ['VARCHAR']
), nodes AS (
    SELECT DISTINCT asin, depth::INTEGER AS depth, array_to_string(names[1:depth], ' > ') AS category FROM named
)
SELECT depth, category, count(DISTINCT asin) AS n_products, count(score) AS n_reviews, avg(score) AS mean_polarity
FROM nodes
LEFT JOIN document_scores USING (asin)
GROUP BY ALL
