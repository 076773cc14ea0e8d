WITH exported AS (
    SELECT id, asin, reviewername AS reviewer_name, title AS summary, reviewtext AS review_text,
           if(isfinite(overall), overall, NULL) AS overall, if(isfinite(polarity), polarity, NULL) AS score,
           strftime(epoch_ms(reviewtime::BIGINT * 1000), '%m %-d, %Y') AS review_time
    FROM reviews
)
SELECT *,
       (1 + list_count([asin, reviewer_name, summary, review_text, review_time])
           + list_count([overall, score]))::INTEGER AS n_fields
FROM exported
