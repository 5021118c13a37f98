WITH accounts AS ({{latest_accounts}}),
movements AS (
    SELECT gl_account AS own, amount, posting_date >= '2018-10-01' AS in_year
    FROM ({{ledger_lines}}) WHERE posting_date <= '2019-12-31'
    UNION ALL
    SELECT gl_account, balance, false FROM opening_balances
),
sorted AS (
    SELECT own, amount,
           CASE WHEN left(fr_map::VARCHAR, 1) IN ('6', '7')
                THEN if(in_year, 'result of the year', 'earlier results')
                ELSE 'balance sheet' END AS nature
    FROM movements LEFT JOIN accounts ON account = own
),
carried AS (
    SELECT amount, nature, CASE nature
        WHEN 'result of the year' THEN (SELECT min(account) FROM accounts WHERE fr_map::VARCHAR LIKE '12%')
        WHEN 'earlier results' THEN (SELECT min(account) FROM accounts WHERE fr_map::VARCHAR LIKE '11%')
        ELSE own END AS gl_account
    FROM sorted
)
SELECT gl_account, sum(amount) AS balance, nature FROM carried GROUP BY ALL HAVING balance <> 0
