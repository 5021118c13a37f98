WITH {{ledger_and_maps}}
SELECT doc_number, gl_account, CompteLib FROM ({{mapped_lines}})
