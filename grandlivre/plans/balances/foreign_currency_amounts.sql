WITH rated AS (
    SELECT *, amount_doc::DOUBLE / nullif(amount, 0)::DOUBLE AS rate
    FROM ({{ledger_lines}}) WHERE doc_currency <> local_currency
)
SELECT doc_number, gl_account, posting_date, amount, amount_doc AS MontantDevise,
       doc_currency AS ldevise, rate,
       CASE WHEN posting_date IS NOT NULL THEN median(rate) OVER same_month END AS usual_rate
FROM rated
WINDOW same_month AS (PARTITION BY doc_currency, local_currency, date_trunc('month', posting_date))
