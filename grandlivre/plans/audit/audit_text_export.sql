WITH dated AS (
    SELECT * REPLACE (strftime(EcritureDate, '%Y/%m/%d') AS EcritureDate,
                      strftime(PieceDate, '%Y/%m/%d') AS PieceDate,
                      strftime(ValidDate, '%Y/%m/%d') AS ValidDate,
                      Debit::VARCHAR AS Debit, Credit::VARCHAR AS Credit)
    FROM ({{audit_file}})
)
SELECT array_to_string([
    CASE WHEN v IS NULL THEN ' '
         WHEN regexp_matches(v, '[|"\r\n]') THEN '"' || replace(v, '"', '""') || '"'
         ELSE v END
    FOR v IN [{{audit_columns}}]], '|') AS record
FROM dated
