-- The stored reviews, which have no feed_no, and all messages that name a review.
SELECT 'review ' || id AS version, NULL AS feed_no, id, asin, overall, reviewtext, title FROM reviews
UNION ALL
SELECT 'message ' || feed_no, feed_no, id, asin, overall, reviewtext, title FROM review_messages WHERE id IS NOT NULL
