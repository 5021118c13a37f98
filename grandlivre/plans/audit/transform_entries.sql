WITH {{ledger_and_maps}}
SELECT {{audit_columns}} FROM ({{transformed_lines}})
