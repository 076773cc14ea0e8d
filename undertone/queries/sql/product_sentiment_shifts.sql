WITH splits AS (
    SELECT asin, shift_month,
           count(*) FILTER (WHERE month_start < shift_month) AS n_before,
           count(*) FILTER (WHERE month_start >= shift_month) AS n_after,
           avg(polarity) FILTER (WHERE month_start < shift_month) AS mean_before,
           avg(polarity) FILTER (WHERE month_start >= shift_month) AS mean_after
    FROM (SELECT DISTINCT asin, month_start AS shift_month FROM dated_reviews)
    JOIN dated_reviews USING (asin)
    GROUP BY asin, shift_month
)
SELECT *
FROM splits
WHERE n_before >= 5 AND n_after >= 5
QUALIFY row_number() OVER (
    PARTITION BY asin
    ORDER BY round(abs(mean_after - mean_before) * sqrt(n_before * n_after / (n_before + n_after)), 9) DESC, shift_month
) = 1
