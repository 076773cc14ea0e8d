SELECT unnest(['body', 'title']) AS kind, oid AS id, unnest([body, title]) AS text, ['full'] AS variants
FROM typed_review_documents
