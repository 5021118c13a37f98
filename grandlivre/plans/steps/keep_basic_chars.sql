SELECT *, regexp_replace(label, '[^A-Za-z0-9\-{{white_space}}]', '', 'g') AS result
FROM ({{posted_labels}})
