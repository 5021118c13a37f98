-- The rows of a relation named entries, with their three labels put through the relation rules.
WITH pending AS (
    SELECT unnest(['JournalLib', 'PieceRef', 'EcritureLib']) AS target,
           unnest([JournalLib, PieceRef, EcritureLib]) AS label
    FROM entries
),
results AS MATERIALIZED ({{rewrite_results}})
SELECT x.* REPLACE (j.rewritten AS JournalLib, p.rewritten AS PieceRef, e.rewritten AS EcritureLib)
FROM entries x
LEFT JOIN (FROM results WHERE target = 'JournalLib') j ON j.label = x.JournalLib
LEFT JOIN (FROM results WHERE target = 'PieceRef') p ON p.label = x.PieceRef
LEFT JOIN (FROM results WHERE target = 'EcritureLib') e ON e.label = x.EcritureLib
