WITH k AS (
    SELECT doc_number, gl_account, coalesce(sum(amount), 0) AS amount FROM gl_parked
    WHERE doc_number IN (SELECT doc_number FROM gl_posted) GROUP BY ALL
),
p AS (
    SELECT doc_number, gl_account, coalesce(sum(amount), 0) AS amount FROM gl_posted
    WHERE doc_number IN (SELECT doc_number FROM gl_parked) GROUP BY ALL
)
SELECT coalesce(k.doc_number, p.doc_number) AS doc_number,
       coalesce(k.gl_account, p.gl_account) AS gl_account,
       coalesce(k.amount, 0) AS parked_amount, coalesce(p.amount, 0) AS posted_amount,
       posted_amount - parked_amount AS difference,
       CASE WHEN k.amount IS NULL THEN 'posted' WHEN p.amount IS NULL THEN 'parked' ELSE 'both' END
           AS found_in
FROM k FULL JOIN p ON k.doc_number = p.doc_number AND k.gl_account IS NOT DISTINCT FROM p.gl_account
WHERE difference <> 0
