WITH {{ledger_and_maps}}
SELECT doc_number, doc_type, header_text, JournalLib FROM ({{mapped_lines}})
