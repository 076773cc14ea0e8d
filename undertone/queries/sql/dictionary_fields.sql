-- Every dictionary line with its token and its value, and whether both are valid.
WITH separated AS (
    SELECT *,
           CASE file_name
               WHEN 'negators' THEN [line_text]
               WHEN 'slang' THEN string_split(line_text, ';')
               ELSE string_split(line_text, chr(9))
           END AS parts
    FROM dictionary_lines
), valued AS (
    SELECT file_name, line_no, line_text, parts[1] AS token,
           CASE
               WHEN file_name = 'modifiers' AND parts[2] <> '' THEN if(parts[2] = '+', 0.293, -0.293)::DOUBLE
               WHEN file_name IN ('lexicon', 'emoticons', 'lexicon_patch')
                   AND regexp_full_match(parts[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN try_cast(parts[2] AS DOUBLE)
           END AS weight,
           CASE
               WHEN file_name = 'slang' AND parts[2] <> ''
                   THEN list_filter(string_split(parts[2], ' '), lambda word: word <> '')
           END AS expansion
    FROM separated
)
SELECT *,
       token <> '' AND (file_name = 'negators' OR coalesce(isfinite(weight), expansion IS NOT NULL)) AS well_formed
FROM valued
