SELECT trunc(overall)::INTEGER AS stars, count(*) AS n_reviews,
       avg(polarity) AS mean_polarity, stddev_samp(polarity) AS stddev_polarity,
       quantile_cont(polarity, 0.25) AS p25, quantile_cont(polarity, 0.5) AS p50, quantile_cont(polarity, 0.75) AS p75
FROM rated_reviews
GROUP BY stars
