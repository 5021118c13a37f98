WITH source_rows AS (
    SELECT 'posted' AS source, false AS superseded, posting_date, amount FROM gl_posted
    UNION ALL
    SELECT 'parked', EXISTS (FROM gl_posted p WHERE p.doc_number IS NOT DISTINCT FROM k.doc_number),
           posting_date, amount
    FROM gl_parked k
    UNION ALL
    SELECT 'opening', false, NULL, balance FROM opening_balances
)
SELECT source,
       CASE WHEN superseded THEN 'superseded'
            WHEN amount IS NULL THEN 'no_amount'
            WHEN source <> 'opening'
                 AND (posting_date IS NULL OR year(posting_date) < 2018
                      OR month(posting_date) <= 9 AND year(posting_date) <> 2019)
                THEN 'outside_year'
            ELSE 'kept' END AS outcome,
       count(*) AS lines, {{debit_and_credit}}
FROM source_rows GROUP BY ALL
