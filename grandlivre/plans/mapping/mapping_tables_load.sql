WITH map_rows AS (
    SELECT 'account' AS map_name, account::VARCHAR AS map_key, ord, fr_label AS label, fr_map
    FROM account_map
    UNION ALL SELECT 'header', doc_header, ord, label_fr, NULL FROM header_map
    UNION ALL SELECT 'code', journal_code, ord, label_fr, NULL FROM code_map
    UNION ALL SELECT 'vendor', vendor_no::VARCHAR, ord, vendor_name, NULL FROM vendor_map
)
SELECT map_name, map_key, max(ord) AS ord, first(label ORDER BY ord DESC) AS label,
       first(fr_map ORDER BY ord DESC) AS fr_map, count(*) AS source_rows,
       count(DISTINCT (label, fr_map)) > 1 AS conflicting
FROM map_rows WHERE map_key IS NOT NULL GROUP BY ALL
