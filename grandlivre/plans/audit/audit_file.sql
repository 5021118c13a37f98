WITH {{ledger_and_maps}}
SELECT {{audit_columns}} FROM ({{finished_lines}})
