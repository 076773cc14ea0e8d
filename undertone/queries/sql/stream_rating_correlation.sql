WITH pairs AS (
    SELECT received_at::DATE AS day, polarity, overall
    FROM message_scores
    WHERE isfinite(overall) AND polarity IS NOT NULL
)
SELECT received_day,
       count(*) FILTER (WHERE day = received_day) AS n_pairs,
       nullif(corr(polarity, overall) FILTER (WHERE day = received_day), 'nan') AS pearson,
       count(*) AS n_to_date, nullif(corr(polarity, overall), 'nan') AS pearson_to_date
FROM (SELECT DISTINCT day AS received_day FROM pairs)
JOIN pairs ON day <= received_day
GROUP BY received_day
