SELECT unnest(['body', 'title']) AS kind, version AS id, unnest([reviewtext, title]) AS text, ['full'] AS variants
FROM review_versions
