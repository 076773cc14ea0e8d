-- Reads revised_lexicon_texts in place of review_texts.
SELECT id, asin, plain.polarity AS old_polarity, patched.polarity AS new_polarity,
       (old_polarity > 1e-9 AND new_polarity < -1e-9) OR (old_polarity < -1e-9 AND new_polarity > 1e-9) AS sign_flipped
FROM scored_reviews plain
JOIN variant_polarities patched USING (id)
WHERE variant_name = 'patched' AND abs(old_polarity - new_polarity) > 1e-8
