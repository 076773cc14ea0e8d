-- Every stretch between spaces, with its placeholder if it is an emoticon.
WITH pieces AS (
    SELECT kind, id, variants, sentence_no,
           generate_subscripts(string_split(sentence, ' '), 1) AS place, unnest(string_split(sentence, ' ')) AS piece
    FROM text_sentences
)
SELECT pieces.*, placeholder
FROM pieces
LEFT JOIN emoticon_placeholders ON token = piece
