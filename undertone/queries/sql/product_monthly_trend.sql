SELECT asin, m.month_start,
       count(*) FILTER (WHERE r.month_start = m.month_start) AS n_reviews,
       avg(polarity) FILTER (WHERE r.month_start = m.month_start) AS mean_polarity,
       avg(polarity) FILTER (WHERE r.month_start >= m.month_start - INTERVAL 2 MONTH) AS recent_mean,
       avg(polarity) AS running_mean
FROM (SELECT DISTINCT asin, month_start FROM dated_reviews) m
JOIN dated_reviews r USING (asin)
WHERE r.month_start <= m.month_start
GROUP BY asin, m.month_start
