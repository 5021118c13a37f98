SELECT 'F' || vendor_name AS CompAuxNum, list_sort(list(DISTINCT vendor_no)) AS vendor_numbers,
       count(*) AS lines, sum(abs(amount)) AS turnover
FROM ({{ledger_lines}}) JOIN ({{latest_vendors}}) ON vendor_no = offset_acct
WHERE vendor_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT vendor_no) > 1
