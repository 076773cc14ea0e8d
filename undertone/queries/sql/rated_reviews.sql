SELECT * FROM scored_reviews WHERE overall BETWEEN 1 AND 5
