SELECT doc_number, offset_acct, vendor_name
FROM ({{ledger_lines}}) LEFT JOIN ({{latest_vendors}}) ON vendor_no = offset_acct
