WITH numbered AS (
    SELECT gl_account,
           row_number() OVER (PARTITION BY gl_account
                              ORDER BY posting_date NULLS LAST, doc_number NULLS LAST, amount)
               AS line_no,
           posting_date, doc_number, amount
    FROM ({{ledger_lines}}) WHERE gl_account IS NOT NULL
)
SELECT *,
       sum(amount) OVER (PARTITION BY gl_account ORDER BY line_no)
       + (SELECT coalesce(sum(balance), 0) FROM opening_balances WHERE gl_account = n.gl_account)
           AS balance
FROM numbered n
