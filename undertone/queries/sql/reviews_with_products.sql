SELECT r.id, asin, reviewername, r.title, reviewtext, reviewtime, overall, p.title AS product_title, description
FROM reviews r
JOIN products p ON p.id = asin
