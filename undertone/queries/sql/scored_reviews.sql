SELECT reviews.* EXCLUDE (polarity), body_score, title_score, scores.polarity, 2 * scores.polarity + 3 AS star_scale
FROM reviews
JOIN variant_polarities scores USING (id)
WHERE variant_name = 'full'
