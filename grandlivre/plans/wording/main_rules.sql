SELECT *, regexp_extract(pattern, '\A[^.+()]*') AS literal_start
FROM label_rules WHERE profile = 'current' AND phase = 1
