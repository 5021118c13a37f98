SELECT *, regexp_replace(label, '\A\p{Nd}+', '') AS result
FROM ({{posted_labels}})
