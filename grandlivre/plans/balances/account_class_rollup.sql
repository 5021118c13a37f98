WITH placed AS (
    SELECT gl_account, amount, fr_map::VARCHAR AS prefix, unnest([0, 1, 2, 3]) AS depth
    FROM ({{ledger_lines}}) LEFT JOIN ({{latest_accounts}}) ON account = gl_account
)
SELECT depth, CASE WHEN depth = 0 THEN '' ELSE coalesce(left(prefix, depth), '<NA>') END
           AS class_code,
       count(*) AS lines, count(DISTINCT gl_account) AS accounts, {{debit_and_credit}},
       sum(amount) AS balance
FROM placed GROUP BY ALL
