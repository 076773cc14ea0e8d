SELECT id, asin, row_number() OVER (ORDER BY asin NULLS LAST, id) - 1 AS row_no FROM reviews
