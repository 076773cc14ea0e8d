WITH reviewed AS (
    SELECT lower(trim(brand, ' ')) AS brand, asin, count(*) AS n, sum(score) AS total, avg(score) AS mean
    FROM first_product_documents
    JOIN document_scores USING (asin)
    GROUP BY ALL
)
SELECT brand, count(*) AS n_products, sum(n)::BIGINT AS n_reviews, sum(total) / sum(n) AS review_mean,
       avg(mean) AS product_mean, first(asin ORDER BY round(mean, 9), asin) AS worst_asin
FROM reviewed
WHERE brand <> ''
GROUP BY brand
