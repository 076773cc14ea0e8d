SELECT id,
       count(score)::INTEGER AS n_sentences,
       (count(*) FILTER (WHERE score > 0))::INTEGER AS n_positive,
       (count(*) FILTER (WHERE score < 0))::INTEGER AS n_negative,
       avg(score) AS body_score
FROM reviews
LEFT JOIN sentence_scores USING (id)
GROUP BY id
