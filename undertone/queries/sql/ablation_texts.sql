SELECT unnest(['body', 'title']) AS kind, id, unnest([reviewtext, title]) AS text,
       ['full', 'no_slang', 'no_capitals', 'no_modifiers', 'no_negation', 'no_contrast', 'no_punctuation'] AS variants
FROM reviews
