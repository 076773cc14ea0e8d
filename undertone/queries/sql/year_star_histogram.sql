SELECT ['year_stars', 'year', 'stars', 'all'][grouping(review_year, stars) + 1] AS grain,
       review_year, stars, count(*) AS n_reviews, avg(text_words) AS mean_text_words
FROM review_measures
GROUP BY GROUPING SETS ((review_year, stars), (review_year), (stars), ())
HAVING count(*) > 0
