SELECT id, reviews.asin, reviews.overall, scored.polarity, star_scale
FROM reviews
LEFT JOIN scored_reviews scored USING (id)
