WITH segmented AS (
    SELECT polarity, star_scale, overall,
           unnest(['year', 'length', 'product']) AS segment_kind,
           unnest([
               year(epoch_ms(reviewtime::BIGINT * 1000))::VARCHAR,
               CASE
                   WHEN length(reviewtext) < 100 THEN 'short'
                   WHEN length(reviewtext) < 1000 THEN 'medium'
                   ELSE 'long'
               END,
               asin
           ]) AS segment
    FROM rated_reviews
)
SELECT segment_kind, segment, count(*) AS n_reviews, avg(abs(star_scale - overall)) AS mean_error,
       CASE
           WHEN max(overall) > min(overall) AND max(polarity) - min(polarity) > 1e-9 THEN corr(polarity, overall)
       END AS pearson
FROM segmented
WHERE segment IS NOT NULL
GROUP BY segment_kind, segment
