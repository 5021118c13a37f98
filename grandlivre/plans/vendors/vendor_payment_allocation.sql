WITH documents AS (
    SELECT offset_acct AS vendor_no, doc_number, sum(amount) AS net, min(posting_date) AS day
    FROM gl_posted
    WHERE amount IS NOT NULL AND doc_number IS NOT NULL AND posting_date IS NOT NULL
      AND offset_acct IN (SELECT vendor_no FROM vendor_map)
    GROUP BY ALL HAVING net <> 0
),
spans AS (
    SELECT *, sum(abs(net)) OVER (PARTITION BY vendor_no, net > 0 ORDER BY day, doc_number) AS high,
           high - abs(net) AS low
    FROM documents
),
matches AS (
    SELECT b.vendor_no, b.doc_number AS bill_doc, p.doc_number AS payment_doc,
           least(b.high, p.high) - greatest(b.low, p.low) AS allocated,
           (p.day - b.day)::INTEGER AS days
    FROM spans b JOIN spans p ON p.vendor_no = b.vendor_no AND p.low < b.high AND b.low < p.high
    WHERE b.net > 0 AND p.net < 0
),
used AS (SELECT vendor_no, unnest([bill_doc, payment_doc]) AS doc_number, allocated FROM matches)
SELECT * FROM matches
UNION ALL
SELECT vendor_no, CASE WHEN net > 0 THEN doc_number END, CASE WHEN net < 0 THEN doc_number END,
       abs(net) - coalesce(sum(allocated), 0) AS remainder, NULL
FROM documents LEFT JOIN used USING (vendor_no, doc_number)
GROUP BY vendor_no, doc_number, net HAVING remainder > 0
