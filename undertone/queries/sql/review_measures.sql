WITH counted AS (
    SELECT *, list_transform([body, title], lambda text: CASE
        WHEN regexp_full_match(text, ' +') THEN 0
        ELSE len(string_split(rtrim(text, ' '), ' '))::INTEGER
    END) AS words
    FROM typed_review_documents
)
SELECT oid,
       try_cast(regexp_extract(review_time, '^[^,]*,[\s\x0b]*([+-]?\d+)[\s\x0b]*$', 1) AS INTEGER) AS review_year,
       try_cast(trunc(rating) AS INTEGER) AS stars,
       length(body)::INTEGER AS text_chars, words[1] AS text_words,
       length(title)::INTEGER AS title_chars, words[2] AS title_words
FROM counted
