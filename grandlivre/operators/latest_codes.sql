SELECT * FROM code_map
WHERE journal_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY journal_code ORDER BY ord DESC) = 1
