WITH movements AS (
    SELECT gl_account, strftime(posting_date, '%Y-%m') AS posted_in, amount
    FROM ({{ledger_lines}}) WHERE posting_date IS NOT NULL
    UNION ALL
    SELECT gl_account, '', balance FROM opening_balances WHERE balance IS NOT NULL
),
by_month AS (
    SELECT *, strftime(unnest(generate_series(DATE '2018-10-01', DATE '2019-12-01',
                                              INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM movements WHERE gl_account IS NOT NULL
)
SELECT gl_account, month, count(*) FILTER (posted_in = month) AS lines,
       coalesce(sum(amount) FILTER (posted_in = month), 0) AS movement,
       coalesce(sum(amount) FILTER (posted_in <= month), 0) AS closing
FROM by_month GROUP BY gl_account, month
