WITH bills AS (
    SELECT offset_acct AS vendor_no, doc_number, sum(amount) AS amount, min(posting_date) AS day,
           min(nullif(upper(regexp_replace(reference, '[^A-Za-z0-9]', '', 'g')), ''))
               AS reference_key
    FROM ({{ledger_lines}}) WHERE offset_acct IN (SELECT vendor_no FROM vendor_map)
    GROUP BY ALL HAVING sum(amount) > 0
)
SELECT vendor_no, a.doc_number AS doc_a, b.doc_number AS doc_b, reference_key, amount,
       abs(a.day - b.day)::INTEGER AS days_apart
FROM bills a JOIN bills b USING (vendor_no, reference_key, amount)
WHERE doc_a < doc_b AND days_apart <= 30
