SELECT unnest(['body', 'title']) AS kind, feed_no AS id, unnest([reviewtext, title]) AS text, ['full'] AS variants
FROM review_messages
