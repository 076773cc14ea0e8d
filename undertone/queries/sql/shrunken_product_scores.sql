SELECT asin, count(*) AS n_reviews, avg(polarity) AS mean_polarity,
       (sum(polarity) + 5 * avg(avg(polarity)) OVER ()) / (count(*) + 5) AS shrunken_polarity
FROM scored_reviews
WHERE asin IS NOT NULL
GROUP BY asin
