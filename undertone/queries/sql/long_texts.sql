SELECT 'body' AS kind, doc_id AS id, text, ['full'] AS variants
FROM documents
