-- The rows of a relation named lines, with the audit columns that both profiles fill alike.
-- Accounts and vendors come from relations of those names, which hold one row per key.
SELECT l.*,
       doc_type AS JournalCode,
       coalesce(c.label_fr, h.label_fr, header_text, doc_type) AS JournalLib,
       doc_number::VARCHAR AS EcritureNum,
       posting_date AS EcritureDate,
       coalesce(a.fr_map::VARCHAR, '<NA>') || gl_account AS CompteNum,
       coalesce(a.fr_label, gl_account::VARCHAR) AS CompteLib,
       'F' || v.vendor_name AS CompAuxNum,
       v.vendor_name AS CompAuxLib,
       reference AS PieceRef,
       document_date AS PieceDate,
       CASE WHEN v.vendor_name IS NULL THEN concat(JournalLib, doc_number)
            ELSE concat(JournalLib, ' de ', v.vendor_name) END AS made_up_label,
       (CASE WHEN amount > 0 THEN amount ELSE 0 END)::DECIMAL(18, 2) AS Debit,
       (CASE WHEN amount < 0 THEN amount ELSE 0 END)::DECIMAL(18, 2) AS Credit,
       entry_date AS ValidDate,
       '' AS MontantDevise
FROM lines l
LEFT JOIN accounts a ON a.account = l.gl_account
LEFT JOIN vendors v ON v.vendor_no = l.offset_acct
LEFT JOIN ({{latest_headers}}) h ON h.doc_header = coalesce(header_text, doc_type)
LEFT JOIN ({{latest_codes}}) c ON c.journal_code = coalesce(h.label_fr, header_text, doc_type)
