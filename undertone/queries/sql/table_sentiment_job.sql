SELECT *, (SELECT count(*) FROM scored_reviews) AS n_scored, (SELECT pearson FROM rating_correlation) AS pearson
FROM product_scores
