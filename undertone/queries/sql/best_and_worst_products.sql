SELECT side,
       row_number() OVER (
           PARTITION BY side ORDER BY if(side = 'best', -1, 1) * round(mean_polarity, 9), n_reviews DESC, id
       )::INTEGER AS place,
       id, title, n_reviews, mean_polarity
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM product_polarity_averages WHERE n_reviews >= 5)
JOIN products ON id = asin
QUALIFY place <= 20
