WITH laid_out AS ({{transformed_lines}}),
profile_rules AS (FROM label_rules WHERE profile = 'current'),
upper_cased AS (SELECT {{upper_case_labels}} FROM ({{translated_wording}}))
FROM (
    WITH entries AS MATERIALIZED (
        SELECT * REPLACE (
            (CASE WHEN regexp_full_match(EcritureLib, '\pN+') OR EcritureLib LIKE '5%'
                  THEN JournalLib ELSE EcritureLib END)
                .regexp_replace('\A\p{Nd}+', '').regexp_replace('\A[^\pL\pN_]+', '') AS EcritureLib)
        FROM upper_cased
    ),
    rules AS (FROM profile_rules WHERE phase = 3)
    FROM ({{rewritten_entries}})
)
