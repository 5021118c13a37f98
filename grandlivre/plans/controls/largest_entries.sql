WITH entries AS (
    SELECT gl_account, doc_number, sum(abs(amount)) AS turnover, sum(amount) AS net
    FROM ({{ledger_lines}}) WHERE gl_account IS NOT NULL AND doc_number IS NOT NULL
    GROUP BY ALL HAVING turnover > 0
)
SELECT gl_account,
       (row_number() OVER (PARTITION BY gl_account ORDER BY turnover DESC, doc_number))::INTEGER
           AS place,
       doc_number, turnover, net,
       turnover::DOUBLE / (sum(turnover) OVER (PARTITION BY gl_account))::DOUBLE AS share
FROM entries QUALIFY place <= 10
