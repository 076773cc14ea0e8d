SELECT asin, if(score > 0, 'praise', 'complaint') AS side, id, sentence_no, sentence, score
FROM sentence_scores
JOIN review_sentences USING (id, sentence_no)
JOIN reviews_with_products USING (id)
WHERE round(score, 9) <> 0
QUALIFY row_number() OVER (PARTITION BY asin, score > 0 ORDER BY abs(round(score, 9)) DESC, id, sentence_no) = 1
