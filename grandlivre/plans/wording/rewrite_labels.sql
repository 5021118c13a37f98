WITH rules AS ({{main_rules}}),
pending AS (
    SELECT unnest(['EcritureLib', 'JournalLib', 'PieceRef']) AS target,
           unnest([text, header_text, reference]) AS label
    FROM (FROM gl_posted UNION ALL BY NAME FROM gl_parked)
)
SELECT *, rewritten <> label AS changed FROM ({{rewrite_results}})
