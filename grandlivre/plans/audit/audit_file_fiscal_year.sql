SELECT * REPLACE (abs(Credit) AS Credit) FROM ({{carry_forward_file}})
UNION ALL
SELECT * FROM ({{audit_file}})
WHERE year(EcritureDate) >= 2018 AND (year(EcritureDate) = 2019 OR month(EcritureDate) > 9)
