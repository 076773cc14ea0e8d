SELECT feed_no, m.id, asin, overall, polarity, p.title AS product_title
FROM message_scores m
LEFT JOIN products p ON p.id = asin
WHERE polarity IS NOT NULL
