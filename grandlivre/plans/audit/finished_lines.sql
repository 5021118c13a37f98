WITH uncleaned AS ({{translated_lines}})
FROM ({{cleaned_lines}})
