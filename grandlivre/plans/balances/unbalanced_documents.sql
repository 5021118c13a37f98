SELECT doc_number, source, count(*) AS lines, {{debit_and_credit}}, sum(amount) AS difference,
       min(posting_date) AS first_posting
FROM ({{ledger_lines}})
GROUP BY ALL HAVING sum(amount) <> 0
