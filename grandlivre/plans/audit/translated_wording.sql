-- The rows of a relation named laid_out after the first two phases of the relation profile_rules.
WITH main_phase AS (
    WITH entries AS MATERIALIZED (FROM laid_out), rules AS (FROM profile_rules WHERE phase = 1)
    FROM ({{rewritten_entries}})
),
without_tokens AS (
    SELECT * EXCLUDE (JournalLib, PieceRef, EcritureLib),
           replace(replace(replace(replace(COLUMNS(['JournalLib', 'PieceRef', 'EcritureLib']),
               ' NaT ', ''), ' NAN ', ''), ' nan ', ''), ' nannan ', '')
    FROM main_phase
),
coded AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(JournalLib, '\pN+') THEN JournalCode ELSE JournalLib END
            AS JournalLib)
    FROM without_tokens
),
repaired AS (
    WITH entries AS MATERIALIZED (
        SELECT x.* REPLACE (coalesce(c.label_fr, x.JournalLib) AS JournalLib)
        FROM coded x LEFT JOIN ({{latest_codes}}) c ON c.journal_code = x.JournalLib
    ),
    rules AS (FROM profile_rules WHERE phase = 2)
    FROM ({{rewritten_entries}})
)
SELECT * REPLACE (
    coalesce(PieceRef, concat(JournalLib, ' ', strftime(PieceDate, '%Y%m%d'))) AS PieceRef,
    (CASE WHEN regexp_full_match(EcritureLib, '\pN+') THEN concat(JournalLib, EcritureNum)
          ELSE EcritureLib END).{{full_upper}} AS EcritureLib,
    abs(Credit) AS Credit)
FROM repaired
