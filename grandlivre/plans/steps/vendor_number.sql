WITH {{ledger_and_maps}}
SELECT doc_number, offset_acct, CompAuxLib, CompAuxNum FROM ({{mapped_lines}})
