WITH verdicts AS (
    SELECT EcritureNum,
           regexp_full_match(coalesce(COLUMNS([
               'JournalCode', 'JournalLib', 'EcritureNum', 'EcritureDate', 'CompteNum', 'CompteLib',
               'PieceRef', 'PieceDate', 'EcritureLib', 'ValidDate'])::VARCHAR, ''),
               '[{{white_space}}]*') AS "missing_\0",
           CompteNum LIKE '<NA>%' AS unmapped_account,
           Debit = 0 AND Credit = 0 AS zero_amount,
           regexp_matches(concat({{audit_columns}}), '[|\r\n]') AS separator_in_value,
           regexp_matches(concat(JournalLib, PieceRef, EcritureLib), '[^A-Z0-9\-{{white_space}}]')
               AS label_characters
    FROM ({{audit_file}})
    UNION ALL BY NAME
    SELECT NULL AS EcritureNum
)
SELECT check_name, count(*) FILTER (fails) AS failing_lines,
       count(DISTINCT EcritureNum) FILTER (fails) AS failing_documents
FROM verdicts UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (EcritureNum))))
GROUP BY ALL
