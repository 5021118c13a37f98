WITH documents AS (
    SELECT doc_number, sum(amount) AS debit,
           sum(sum(amount)) OVER (ORDER BY doc_number) AS cumulative_debit
    FROM ({{ledger_lines}}) WHERE doc_number IS NOT NULL AND amount > 0 GROUP BY doc_number
)
SELECT *, (((cumulative_debit + 50000) * 100)::HUGEINT // 10000000
           - ((cumulative_debit - debit + 50000) * 100)::HUGEINT // 10000000)::BIGINT AS hits
FROM documents WHERE hits > 0
