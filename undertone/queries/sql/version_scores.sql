-- Reads version_texts in place of review_texts.
SELECT v.id, asin, overall, polarity, feed_no
FROM review_versions v
LEFT JOIN variant_polarities scores ON scores.id = version
