WITH {{ledger_and_maps}}
SELECT doc_number, text, EcritureLib FROM ({{transformed_lines}})
