WITH dated AS (SELECT *, strftime(posting_date, '%Y-%m') AS month FROM ({{ledger_lines}})),
scoped AS (
    SELECT 'journal_month' AS scope, doc_type, month, doc_number, amount FROM dated
    UNION ALL SELECT 'journal', doc_type, NULL, doc_number, amount FROM dated
    UNION ALL SELECT 'month', NULL, month, doc_number, amount FROM dated
    UNION ALL SELECT 'all', NULL, NULL, doc_number, amount FROM dated
)
SELECT scope, doc_type, month, coalesce(label_fr, doc_type) AS journal_name, count(*) AS lines,
       count(DISTINCT doc_number) AS documents, {{debit_and_credit}}, sum(amount) AS difference
FROM scoped LEFT JOIN ({{latest_codes}}) ON journal_code = doc_type
GROUP BY ALL
