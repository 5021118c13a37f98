SELECT 'posted' AS source, * FROM gl_posted
UNION ALL BY NAME
SELECT 'parked' AS source, * FROM gl_parked k
WHERE NOT EXISTS (SELECT 1 FROM gl_posted p WHERE p.doc_number IS NOT DISTINCT FROM k.doc_number)
