SELECT unnest(['body', 'title']) AS kind, id, unnest([reviewtext, title]) AS text,
       ['full', 'patched', 'emoticons'] AS variants
FROM reviews
