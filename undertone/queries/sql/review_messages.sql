SELECT DISTINCT * FROM review_feed
