WITH {{ledger_and_maps}}
SELECT doc_number, amount, Debit, Credit FROM ({{mapped_lines}})
