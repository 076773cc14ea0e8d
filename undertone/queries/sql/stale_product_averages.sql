SELECT id, polarityavg AS stored_average, mean_polarity AS fresh_average,
       CASE
           WHEN polarityavg IS NULL THEN 'missing'
           WHEN mean_polarity IS NULL THEN 'unfounded'
           ELSE 'outdated'
       END AS problem
FROM products
LEFT JOIN product_polarity_averages ON asin = id
WHERE (polarityavg IS NULL) <> (mean_polarity IS NULL) OR abs(polarityavg - mean_polarity) > 1e-6
