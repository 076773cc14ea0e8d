-- Reads both_store_texts in place of review_texts.
SELECT id.asin AS asin,
       count(*) FILTER (WHERE id.store = 'table') AS n_table,
       count(*) FILTER (WHERE id.store = 'docs') AS n_docs,
       avg(polarity) FILTER (WHERE id.store = 'table') AS mean_table,
       avg(polarity) FILTER (WHERE id.store = 'docs') AS mean_docs,
       CASE
           WHEN n_docs = 0 THEN 'table_only'
           WHEN n_table = 0 THEN 'docs_only'
           WHEN n_table <> n_docs THEN 'count_differs'
           WHEN abs(mean_table - mean_docs) > 1e-9 THEN 'mean_differs'
           ELSE 'equal'
       END AS verdict
FROM variant_polarities
GROUP BY id.asin
