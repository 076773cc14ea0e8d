SELECT asin, epoch_ms(reviewtime::BIGINT * 1000)::DATE AS review_day,
       count(*) AS n_messages, count(polarity) AS n_scored, avg(polarity) AS mean_polarity
FROM message_scores
WHERE asin IS NOT NULL AND abs(epoch_us(received_at) - reviewtime::BIGINT * 1000000) <= 604800000000
GROUP BY ALL
