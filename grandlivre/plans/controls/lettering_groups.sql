SELECT gl_account, assignment, count(*) AS lines, count(DISTINCT doc_number) AS documents,
       sum(amount) AS residual, residual = 0 AND lines >= 2 AS settled,
       CASE WHEN settled THEN max(entry_date) END AS settled_on
FROM ({{ledger_lines}}) WHERE gl_account IS NOT NULL AND assignment <> ''
GROUP BY gl_account, assignment
