SELECT p.id, p.description, p.title, avg(polarity) AS polarityavg
FROM scored_reviews
JOIN products p ON p.id = asin
GROUP BY ALL
