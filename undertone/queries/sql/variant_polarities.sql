SELECT variant_name, id,
       avg(score) FILTER (WHERE kind = 'body') AS body_score,
       max(score) FILTER (WHERE kind = 'title' AND sentence_no = 0) AS title_score,
       (body_score + title_score) / 2 AS polarity
FROM scored_sentences
GROUP BY variant_name, id
HAVING polarity IS NOT NULL
