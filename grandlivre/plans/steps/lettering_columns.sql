SELECT doc_number, entry_date, assignment AS EcritureLet,
       CASE WHEN assignment IS NULL THEN '' ELSE strftime(entry_date, '%Y%m%d') END AS DateLet
FROM ({{ledger_lines}})
