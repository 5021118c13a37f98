WITH {{ledger_and_maps}}
SELECT doc_number, gl_account, CompteNum FROM ({{mapped_lines}})
