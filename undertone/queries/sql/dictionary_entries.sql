-- The last well-formed line for each token, in the five dictionaries and in the proposed patch.
SELECT file_name, token, weight, expansion, line_no
FROM dictionary_fields
WHERE well_formed
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_name, token)
