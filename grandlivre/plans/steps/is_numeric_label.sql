SELECT *, regexp_full_match(label, '\pN+') AS result
FROM ({{posted_labels}})
