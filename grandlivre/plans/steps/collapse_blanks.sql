SELECT *, regexp_replace(label, ' +', ' ', 'g') AS result
FROM ({{posted_labels}})
