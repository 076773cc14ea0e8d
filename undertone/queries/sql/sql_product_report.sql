SELECT p.id, p.title, count(r.id) AS n_reviews,
       count(*) FILTER (WHERE overall BETWEEN 1 AND 5) AS n_rated,
       avg(overall) FILTER (WHERE overall BETWEEN 1 AND 5) AS given_stars,
       avg(star_scale) FILTER (WHERE overall BETWEEN 1 AND 5) AS written_stars
FROM products p
LEFT JOIN scored_reviews r ON asin = p.id
GROUP BY p.id, p.title
