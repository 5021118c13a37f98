WITH used AS (
    SELECT map_name, map_key, count(*) AS lines, sum(abs(amount)) AS turnover
    FROM (
        SELECT amount, unnest(['account', 'vendor', 'header', 'code']) AS map_name,
               unnest([gl_account::VARCHAR, offset_acct::VARCHAR, header_text, doc_type]) AS map_key
        FROM ({{ledger_lines}})
    )
    WHERE map_key IS NOT NULL GROUP BY ALL
),
mapped AS (
    FROM ({{mapping_tables_load}})
    WHERE CASE WHEN map_name = 'account' THEN fr_map IS NOT NULL ELSE label IS NOT NULL END
)
SELECT map_name, map_key,
       CASE WHEN ord IS NULL THEN 'unmapped' WHEN lines IS NULL THEN 'unused' ELSE 'used' END
           AS status,
       coalesce(lines, 0) AS lines, coalesce(turnover, 0) AS turnover
FROM used FULL JOIN mapped USING (map_name, map_key)
