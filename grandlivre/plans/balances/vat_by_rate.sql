WITH sorted AS (
    SELECT doc_number, posting_date, fr_map::VARCHAR AS prefix,
           if(regexp_matches(prefix, '^(70|4457)'), 'sales', 'purchases') AS side,
           if(side = 'sales', -amount, amount) AS signed, prefix LIKE '445%' AS is_tax
    FROM ({{ledger_lines}}) JOIN ({{latest_accounts}}) ON account = gl_account
    WHERE doc_number IS NOT NULL AND regexp_matches(prefix, '^(70|4457|2[01]|6[012]|4456)')
),
documents AS (
    SELECT side, strftime(min(posting_date), '%Y-%m') AS month,
           sum(if(is_tax, 0, signed)) AS base, sum(if(is_tax, signed, 0)) AS tax
    FROM sorted GROUP BY doc_number, side
),
rated AS (
    SELECT *, abs(base * 100)::HUGEINT AS cents,
           sign(tax) * sign(base) * ((abs(tax * 100)::HUGEINT * 2000 + cents) // nullif(2 * cents, 0))
               AS tenths
    FROM documents
)
SELECT month, side, (tenths::DECIMAL(30, 0) * 0.1)::DECIMAL(38, 1) AS rate, count(*) AS documents,
       sum(base) AS base, sum(tax) AS tax
FROM rated GROUP BY ALL
