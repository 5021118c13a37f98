-- The rows of a relation named uncleaned after label cleaning.
WITH spelled_out AS (
    SELECT * EXCLUDE (JournalCode, JournalLib, CompteLib, CompAuxLib, PieceRef, EcritureLib),
           regexp_replace(COLUMNS(['JournalCode', 'JournalLib', 'CompteLib', 'CompAuxLib',
                                   'PieceRef', 'EcritureLib']), '\A(&| & )\z', ' ET ')
    FROM uncleaned
),
basic AS (
    SELECT * EXCLUDE (JournalLib, PieceRef, EcritureLib),
           regexp_replace(regexp_replace(
               translate(COLUMNS(['JournalLib', 'PieceRef', 'EcritureLib']), 'ÉÔÀÈÛ', 'EOAEU'),
               '\A\p{Nd}+', ' '), '[^A-Za-z0-9\-{{white_space}}]', '', 'g')
    FROM spelled_out
),
worded AS (
    SELECT * REPLACE (
        CASE WHEN EcritureLib LIKE 'MB%' OR EcritureLib LIKE 'MK%' THEN 'FACTURE COUPA'
             WHEN EcritureLib LIKE 'AF%' THEN concat('DEPRECIATION DE', CompteLib)
             ELSE replace(EcritureLib, 'WORKING REPAS', 'REPAS DE TRAVAIL') END AS EcritureLib)
    FROM basic
),
trimmed AS (
    SELECT * EXCLUDE (JournalLib, PieceRef, EcritureLib),
           regexp_replace(COLUMNS(['JournalLib', 'PieceRef', 'EcritureLib']),
                          '\A[{{white_space}}]+', '')
    FROM worded
),
recoded AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(JournalLib, '[0-9]+') THEN JournalCode ELSE JournalLib END
            AS JournalLib)
    FROM trimmed
),
named AS (
    SELECT x.* REPLACE (coalesce(c.label_fr, x.JournalLib) AS JournalLib)
    FROM recoded x LEFT JOIN ({{latest_codes}}) c ON c.journal_code = x.JournalLib
),
filled AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(EcritureLib, '[0-9]+') THEN JournalLib ELSE EcritureLib END
            AS EcritureLib,
        coalesce(PieceRef, JournalLib) AS PieceRef)
    FROM named
)
SELECT {{upper_case_labels}} FROM filled
