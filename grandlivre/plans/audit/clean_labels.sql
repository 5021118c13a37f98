WITH {{ledger_and_maps}},
uncleaned AS (SELECT {{upper_case_labels}} FROM ({{transformed_lines}}))
SELECT {{audit_columns}} FROM ({{cleaned_lines}})
