WITH rounded AS (
    SELECT round(polarity, 9) AS polarity, overall FROM rated_reviews
), ranked AS (
    SELECT overall,
           rank() OVER (ORDER BY polarity) + (count(*) OVER (PARTITION BY polarity) - 1) / 2 AS x,
           rank() OVER (ORDER BY overall) + (count(*) OVER (PARTITION BY overall) - 1) / 2 AS y,
           count_if(overall <= 2) OVER (ORDER BY polarity)
               - count_if(overall <= 2) OVER (PARTITION BY polarity) / 2 AS wins
    FROM rounded
)
SELECT count(*) AS n_reviews, nullif(corr(x, y), 'nan') AS spearman,
       avg(wins) FILTER (WHERE overall >= 4) / nullif(count_if(overall <= 2), 0) AS auc
FROM ranked
