-- Reads message_texts in place of review_texts.
SELECT m.*, polarity
FROM review_messages m
LEFT JOIN variant_polarities scores ON scores.id = feed_no
