-- Reads revised_lexicon_texts in place of review_texts.
WITH counted AS (
    SELECT id, sum(n_emoticons)::INTEGER AS n_emoticons
    FROM tokenized_sentences
    WHERE kind = 'body' OR sentence_no = 0
    GROUP BY id
)
SELECT id, n_emoticons, plain.polarity, aware.polarity AS emoticon_polarity
FROM scored_reviews plain
JOIN variant_polarities aware USING (id)
JOIN counted USING (id)
WHERE variant_name = 'emoticons'
