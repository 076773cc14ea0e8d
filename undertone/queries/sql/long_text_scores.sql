-- Reads long_texts in place of review_texts.
SELECT doc_id, count(score)::INTEGER AS n_sentences, coalesce(sum(n_hits), 0)::INTEGER AS n_hits,
       avg(score) AS score, min(score) AS min_score, max(score) AS max_score
FROM documents
LEFT JOIN sentence_scores ON id = doc_id
GROUP BY doc_id
