WITH cells AS (
    SELECT (cell // 5 + 1)::INTEGER AS given_stars, (cell % 5 + 1)::INTEGER AS implied_stars FROM range(25) grid(cell)
)
SELECT given_stars, implied_stars, count(id) AS n_reviews,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY given_stars), 0) AS share
FROM cells
LEFT JOIN rated_reviews ON trunc(overall) = given_stars AND floor(round(star_scale, 9) + 0.5) = implied_stars
GROUP BY given_stars, implied_stars
