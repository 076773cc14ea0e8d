SELECT asin, polarity, date_trunc('month', epoch_ms(reviewtime::BIGINT * 1000))::DATE AS month_start
FROM scored_reviews
WHERE asin IS NOT NULL AND reviewtime IS NOT NULL
