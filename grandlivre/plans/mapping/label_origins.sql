SELECT doc_type,
       CASE WHEN h.label_fr IS NOT NULL AND c.label_fr IS NOT NULL THEN 'both_maps'
            WHEN h.label_fr IS NOT NULL THEN 'header_map'
            WHEN c.label_fr IS NOT NULL THEN 'code_map'
            WHEN header_text IS NOT NULL THEN 'header'
            WHEN doc_type IS NOT NULL THEN 'code' ELSE 'none' END AS journal_origin,
       CASE WHEN text IS NOT NULL THEN 'text'
            WHEN vendor_name IS NOT NULL THEN 'vendor' ELSE 'number' END AS entry_origin,
       count(*) AS lines, count(*) - count(reference) AS missing_references
FROM ({{ledger_lines}})
LEFT JOIN ({{latest_vendors}}) ON vendor_no = offset_acct
LEFT JOIN ({{latest_headers}}) h ON doc_header = coalesce(header_text, doc_type)
LEFT JOIN ({{latest_codes}}) c ON journal_code = coalesce(h.label_fr, header_text, doc_type)
GROUP BY ALL
