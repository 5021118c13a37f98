WITH {{ledger_and_maps}}
SELECT doc_number, text,
       CASE WHEN regexp_full_match(EcritureLib, '\pN+') THEN concat(JournalLib, doc_number)
            ELSE EcritureLib END AS EcritureLib
FROM ({{transformed_lines}})
