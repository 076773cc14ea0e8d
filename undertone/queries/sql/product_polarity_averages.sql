SELECT asin, count(*) AS n_reviews,
       avg(polarity) AS mean_polarity, min(polarity) AS min_polarity, max(polarity) AS max_polarity
FROM scored_reviews
GROUP BY asin
