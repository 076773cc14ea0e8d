SELECT asin, word AS term, count(DISTINCT id) AS n_reviews, count(*) AS n_sentences,
       count(*) FILTER (WHERE score > 0) AS n_positive,
       count(*) FILTER (WHERE score < 0) AS n_negative,
       avg(score) AS mean_score
FROM unlisted_words
JOIN sentence_scores USING (id, sentence_no)
JOIN reviews USING (id)
WHERE asin IS NOT NULL
GROUP BY asin, word
HAVING n_reviews >= 5
