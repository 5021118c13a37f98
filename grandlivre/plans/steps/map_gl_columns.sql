SELECT doc_type AS JournalCode, doc_number::VARCHAR AS EcritureNum, posting_date AS EcritureDate,
       reference AS PieceRef, document_date AS PieceDate, text AS EcritureLib,
       entry_date AS ValidDate, '' AS EcritureLet, '' AS DateLet, '' AS MontantDevise, '' AS ldevise
FROM ({{ledger_lines}})
