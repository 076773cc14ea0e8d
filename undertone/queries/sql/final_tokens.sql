-- Every token that the rules see, in each variant.
WITH varied AS (
    SELECT *, unnest(variants) AS variant_name FROM written_tokens
), chosen AS (
    SELECT *, if(variant_name = 'no_slang', [token], coalesce(expansion, [token])) AS words FROM varied
), expanded AS (
    SELECT variant_name, kind, id, sentence_no, place, generate_subscripts(words, 1) AS part, unnest(words) AS token
    FROM chosen
)
SELECT variant_name, kind, id, sentence_no,
       (row_number() OVER (PARTITION BY variant_name, kind, id, sentence_no ORDER BY place, part) - 1)::INTEGER AS pos,
       token,
       lower(token) AS word,
       NOT regexp_matches(token, '[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]') AS is_upper
FROM expanded
WHERE NOT (length(token) = 1 AND contains('.,:;-_=^$%&/()|£+<>#§[]{}°*', token))
