-- Reads document_texts in place of review_texts.
SELECT conformed.*, product_id AS asin, polarity AS score
FROM conform_review_documents conformed
JOIN variant_polarities ON id = oid
