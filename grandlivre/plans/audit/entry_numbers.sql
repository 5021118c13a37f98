-- The result of sort_entries without line_no, whose order within a document is open.
SELECT doc_number, gl_account, amount,
       dense_rank() OVER by_number AS entry_no, rank() OVER by_number AS first_line_no
FROM ({{ledger_lines}})
WINDOW by_number AS (ORDER BY doc_number NULLS LAST)
