SELECT * FROM account_map
WHERE account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account ORDER BY ord DESC) = 1
