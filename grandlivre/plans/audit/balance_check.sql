SELECT *, debit - credit AS difference, debit = credit AS balanced
FROM (SELECT count(*) AS lines, {{debit_and_credit}} FROM ({{ledger_lines}}))
