SELECT id, row_no, joined.asin, title, reviewtext, overall, product_title
FROM sorted_review_export
JOIN reviews_with_products joined USING (id)
WHERE row_no // 2000 = (SELECT count(*) // 4000 FROM reviews)
