WITH moved AS (SELECT gl_account, {{debit_and_credit}} FROM ({{ledger_lines}}) GROUP BY ALL),
opened AS (
    SELECT gl_account, sum(balance) AS opening FROM opening_balances
    WHERE balance IS NOT NULL GROUP BY ALL
),
totals AS (
    SELECT coalesce(m.gl_account, o.gl_account) AS gl_account, coalesce(opening, 0) AS opening,
           coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit
    FROM moved m FULL JOIN opened o ON m.gl_account IS NOT DISTINCT FROM o.gl_account
)
SELECT gl_account, coalesce(fr_map::VARCHAR, '<NA>') || gl_account AS CompteNum,
       coalesce(fr_label, gl_account::VARCHAR) AS CompteLib,
       opening, debit, credit, opening + debit - credit AS closing
FROM totals LEFT JOIN ({{latest_accounts}}) ON account = gl_account
