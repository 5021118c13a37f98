SELECT doc_number, posting_date, gl_account, text, amount, copies,
       amount::DECIMAL(38, 2) * (copies - 1) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM gl_posted GROUP BY ALL)
WHERE copies > 1
