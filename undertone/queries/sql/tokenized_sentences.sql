WITH joined AS (
    SELECT kind, id, variants, sentence_no,
           string_agg(coalesce(placeholder, piece), ' ' ORDER BY place) AS masked,
           count(placeholder)::INTEGER AS n_emoticons
    FROM sentence_pieces
    GROUP BY ALL
)
SELECT *,
       len(regexp_extract_all(masked, '!'))::INTEGER AS n_exclamations,
       len(regexp_extract_all(masked, '\?'))::INTEGER AS n_questions,
       regexp_extract_all(
           regexp_replace(
               regexp_replace(masked, '(\pL)([nN]''[tT])\b', '\1 \2', 'g'), '(?i)\b(can)(not)\b', '\1 \2', 'g'
           ),
           '[nN]''[tT]\b|''(?:[sS]|(?i:m|d|re|ve|ll))\b|\d+(?:[.,:]\d+)+|[\pL\pN]+(?:[-/][\pL\pN]+)*'
               || '|[!?]+|\.{3,}|[^\s\x0b]'
       ) AS tokens
FROM joined
