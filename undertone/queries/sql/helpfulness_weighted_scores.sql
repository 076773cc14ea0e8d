WITH voted AS (
    SELECT oid,
           CASE
               WHEN json_type(doc, '$.helpful[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                   THEN greatest(try_cast(doc ->> '$.helpful[0]' AS DOUBLE), 0)
               ELSE 0
           END AS votes
    FROM typed_review_documents
)
SELECT asin, count(*) AS n_reviews, count(*) FILTER (WHERE votes > 0) AS n_endorsed,
       avg(score) AS mean_polarity, weighted_avg(score, 1 + votes) AS weighted_polarity
FROM document_scores
JOIN voted USING (oid)
WHERE asin IS NOT NULL
GROUP BY asin
