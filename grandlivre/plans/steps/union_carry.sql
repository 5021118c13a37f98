SELECT * REPLACE (abs(Credit) AS Credit)
FROM (FROM ({{carry_forward_file}}) UNION ALL FROM ({{transform_entries}}))
