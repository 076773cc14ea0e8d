SELECT r.id, asin, p.title AS product_title, r.title, overall, polarity, round(star_scale - overall, 9) AS gap,
       if(gap > 0, 'words_warmer', 'words_colder') AS direction
FROM rated_reviews r
LEFT JOIN products p ON p.id = asin
WHERE abs(gap) >= 2
