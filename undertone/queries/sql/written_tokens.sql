-- Every token as written, with its expansion if it is slang.
WITH listed AS (
    SELECT kind, id, variants, sentence_no, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM tokenized_sentences
)
SELECT listed.*, expansion
FROM listed
LEFT JOIN dictionary_entries slang ON file_name = 'slang' AND slang.token = listed.token
