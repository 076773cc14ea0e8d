SELECT count(*) AS n_pairs,
       nullif(corr(polarity, overall), 'nan') AS pearson,
       nullif(corr(star_scale, overall), 'nan') AS pearson_star_scale,
       nullif(corr(body_score, overall), 'nan') AS pearson_body,
       nullif(corr(title_score, overall), 'nan') AS pearson_title
FROM scored_reviews
WHERE isfinite(overall)
