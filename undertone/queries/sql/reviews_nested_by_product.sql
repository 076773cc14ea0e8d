WITH paged AS (
    SELECT *, ((row_number() OVER (PARTITION BY asin ORDER BY id) - 1) // 2000)::INTEGER AS page_no
    FROM reviews_with_products
)
SELECT asin, page_no, product_title AS title, description, count(*)::INTEGER AS n_reviews,
       list(struct_pack(id, reviewername, title := paged.title, reviewtext, reviewtime, overall) ORDER BY id) AS reviews
FROM paged
GROUP BY asin, page_no, product_title, description
