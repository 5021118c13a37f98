WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({{ledger_lines}})),
accounts AS ({{latest_accounts}}),
vendors AS ({{latest_vendors}}),
pairs AS (
    SELECT unnest(['JournalLib', 'PieceRef', 'EcritureLib']) AS target,
           unnest([o.JournalLib, o.PieceRef, o.EcritureLib]) AS legacy_label,
           unnest([n.JournalLib, n.PieceRef, n.EcritureLib]) AS current_label
    FROM ({{legacy_lines}}) o JOIN ({{finished_lines}}) n USING (line)
)
SELECT *, count(*) AS lines FROM pairs
WHERE (legacy_label).{{full_upper}} IS DISTINCT FROM current_label GROUP BY ALL
