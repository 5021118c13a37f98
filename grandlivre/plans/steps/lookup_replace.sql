SELECT doc_number, doc_type, coalesce(label_fr, doc_type) AS journal_name
FROM ({{ledger_lines}}) LEFT JOIN ({{latest_codes}}) ON journal_code = doc_type
