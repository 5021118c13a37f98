SELECT vendor_no, 'F' || vendor_name AS CompAuxNum, vendor_name AS CompAuxLib, count(*) AS lines,
       count(DISTINCT doc_number) AS documents, {{debit_and_credit}}, sum(amount) AS balance,
       min(posting_date) AS first_posting, max(posting_date) AS last_posting
FROM ({{ledger_lines}}) JOIN ({{latest_vendors}}) ON vendor_no = offset_acct
WHERE vendor_name IS NOT NULL
GROUP BY ALL
