SELECT file_name, line_no, line_text
FROM dictionary_fields
WHERE NOT well_formed AND file_name IN ('lexicon', 'emoticons', 'modifiers', 'slang', 'negators')
