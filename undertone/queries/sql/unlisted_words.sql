-- The distinct all-letter words of each review sentence that are no sentiment word, modifier or negator.
SELECT DISTINCT id, sentence_no, word
FROM final_tokens
WHERE kind = 'body'
  AND regexp_full_match(word, '\pL+')
  AND word NOT IN (SELECT token FROM dictionary_entries WHERE file_name IN ('lexicon', 'modifiers', 'negators'))
