WITH marked AS (
    SELECT * REPLACE (
        regexp_replace(replace(text, chr(31), ''), '((?:[^.]\.|[!?])["'')\]]*)[\s\x0b]+', '\1' || chr(31), 'g') AS text
    )
    FROM review_texts
), cut AS (
    SELECT *, string_split(
        regexp_replace(text, '\b(Mr|Mrs|Ms|Dr|St|vs|e\.g|i\.e)\.\x1f', '\1. ', 'g'), chr(31)
    ) AS pieces
    FROM marked
), trimmed AS (
    SELECT *, list_filter(
        list_transform(pieces, lambda piece: regexp_replace(piece, '^[\s\x0b]+|[\s\x0b]+$', '', 'g')),
        lambda piece: piece <> ''
    ) AS kept
    FROM cut
)
SELECT kind, id, variants, (generate_subscripts(kept, 1) - 1)::INTEGER AS sentence_no, unnest(kept) AS sentence
FROM trimmed
