WITH judged AS (
    SELECT id, asin, polarity IS NOT NULL AS had_polarity,
           list_transform([reviewtext, title], lambda text: CASE
               WHEN text IS NULL THEN 'null'
               WHEN text = '' THEN 'empty'
               WHEN regexp_full_match(text, '[\s\x0b\x1f]+') THEN 'blank'
               ELSE 'ok'
           END) AS states
    FROM reviews
)
SELECT id, asin, states[1] AS text_state, states[2] AS title_state, had_polarity
FROM judged
WHERE states <> ['ok', 'ok']
