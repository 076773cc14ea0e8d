SELECT *
FROM (
    SELECT 'reviews' AS metric, count(*) AS n, NULL::DOUBLE AS mean FROM review_measures
    UNION ALL SELECT 'url', count(*), NULL FROM url_only_reviews
    UNION ALL SELECT 'year', count(review_year), NULL FROM review_measures
    UNION ALL SELECT 'stars', count(rating), NULL FROM typed_review_documents
    UNION ALL SELECT 'text', count(text_chars), avg(text_chars) FROM review_measures
    UNION ALL SELECT 'text_words', count(text_words), avg(text_words) FROM review_measures
    UNION ALL SELECT 'title', count(title_chars), avg(title_chars) FROM review_measures
    UNION ALL SELECT 'title_words', count(title_words), avg(title_words) FROM review_measures
)
WHERE n > 0 OR metric = 'reviews'
