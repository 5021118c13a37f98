SELECT *, regexp_replace(label, '\A[{{white_space}}]+', '') AS result
FROM ({{posted_labels}})
