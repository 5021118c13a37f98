SELECT * REPLACE (abs(Credit) AS Credit) FROM ({{debit_credit_split}})
