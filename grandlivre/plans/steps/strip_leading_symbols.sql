SELECT *, regexp_replace(label, '\A[^\pL\pN_]+', '') AS result
FROM ({{posted_labels}})
