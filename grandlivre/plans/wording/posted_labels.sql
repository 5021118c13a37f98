SELECT target, label, count(*) AS lines
FROM (
    SELECT unnest(['EcritureLib', 'JournalLib', 'PieceRef']) AS target,
           unnest([text, header_text, reference]) AS label
    FROM gl_posted
)
WHERE label IS NOT NULL GROUP BY ALL
