SELECT *
FROM dictionary_entries
WHERE file_name IN ('lexicon', 'emoticons', 'modifiers', 'slang', 'negators')
