SELECT token, weight, 'EMOTICON' || (row_number() OVER (ORDER BY token) - 1) AS placeholder
FROM dictionary_entries
WHERE file_name = 'emoticons'
