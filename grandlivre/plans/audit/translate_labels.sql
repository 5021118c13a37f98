WITH {{ledger_and_maps}}
SELECT {{audit_columns}} FROM ({{translated_lines}})
