WITH {{ledger_and_maps}}
SELECT {{audit_columns}} AS Idevise FROM ({{legacy_lines}})
