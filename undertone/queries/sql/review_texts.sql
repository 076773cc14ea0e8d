-- The texts to score, each with the variants of the rules to score it under.
SELECT unnest(['body', 'title']) AS kind, id, unnest([reviewtext, title]) AS text, ['full'] AS variants
FROM reviews
