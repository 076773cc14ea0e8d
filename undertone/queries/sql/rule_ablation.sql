-- Reads ablation_texts in place of review_texts.
SELECT variant_name,
       count(*) FILTER (WHERE abs(varied.polarity - plain.polarity) > 1e-8) AS n_changed,
       avg(varied.polarity) AS mean_polarity,
       nullif(corr(varied.polarity, overall) FILTER (WHERE isfinite(overall)), 'nan') AS pearson
FROM scored_reviews plain
JOIN variant_polarities varied USING (id)
GROUP BY variant_name
