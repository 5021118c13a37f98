WITH nets AS (
    SELECT doc_number, coalesce(fr_map::VARCHAR, '<NA>') AS prefix, sum(amount) AS net
    FROM ({{ledger_lines}}) LEFT JOIN ({{latest_accounts}}) ON account = gl_account
    GROUP BY ALL
),
credits AS (SELECT *, sum(net) OVER (PARTITION BY doc_number) AS credited FROM nets WHERE net < 0)
SELECT d.prefix AS debit_prefix, c.prefix AS credit_prefix, count(*) AS documents,
       sum(d.net::DOUBLE * c.net::DOUBLE / credited::DOUBLE) AS flow
FROM nets d JOIN credits c USING (doc_number)
WHERE d.net > 0
GROUP BY ALL
