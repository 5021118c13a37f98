WITH {{ledger_and_maps}},
filled AS (
    SELECT f.* REPLACE (
        CASE WHEN settled THEN assignment END AS EcritureLet,
        coalesce(strftime(settled_on, '%Y%m%d'), '') AS DateLet,
        coalesce(CASE WHEN doc_currency <> local_currency THEN amount_doc::VARCHAR END, '')
            AS MontantDevise,
        CASE WHEN doc_currency <> local_currency THEN doc_currency END AS ldevise)
    FROM ({{finished_lines}}) f LEFT JOIN ({{lettering_groups}}) USING (gl_account, assignment)
)
SELECT {{audit_columns}}
FROM (
    SELECT * REPLACE (
        regexp_replace(coalesce(EcritureLet, ''), '\A(&| & )\z', ' ET ') AS EcritureLet,
        regexp_replace(coalesce(ldevise, ''), '\A(&| & )\z', ' ET ') AS ldevise)
    FROM filled
)
