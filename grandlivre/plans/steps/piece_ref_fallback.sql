WITH {{ledger_and_maps}}
SELECT doc_number, reference,
       coalesce(reference, concat(JournalLib, ' ', strftime(document_date, '%Y%m%d'))) AS PieceRef
FROM ({{mapped_lines}})
