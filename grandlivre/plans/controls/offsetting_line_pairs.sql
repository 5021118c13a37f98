WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gl_account, amount ORDER BY posting_date, doc_number)
               AS pair_no
    FROM ({{ledger_lines}}) WHERE doc_number IS NOT NULL AND posting_date IS NOT NULL
)
SELECT d.gl_account, d.amount, d.pair_no, d.doc_number AS debit_doc, c.doc_number AS credit_doc,
       (c.posting_date - d.posting_date)::INTEGER AS days
FROM numbered d
JOIN numbered c ON c.gl_account = d.gl_account AND c.amount = -d.amount AND c.pair_no = d.pair_no
WHERE d.amount > 0
