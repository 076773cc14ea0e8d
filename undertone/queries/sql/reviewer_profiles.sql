WITH compared AS (
    SELECT *, avg(score) OVER (
        PARTITION BY asin ORDER BY reviewer_id RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS peers
    FROM document_scores
    WHERE reviewer_id IS NOT NULL AND asin IS NOT NULL
)
SELECT reviewer_id, count(*) AS n_reviews, count(DISTINCT asin) AS n_products,
       min(reviewed_on) AS first_on, max(reviewed_on) AS last_on,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating,
       avg(score) AS mean_polarity, avg(peers) AS peer_polarity
FROM compared
GROUP BY reviewer_id
