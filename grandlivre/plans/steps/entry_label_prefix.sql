WITH {{ledger_and_maps}}
SELECT doc_number, text,
       CASE WHEN left(EcritureLib, 2) IN ('MB', 'MK') THEN 'FACTURE COUPA'
            WHEN left(EcritureLib, 2) = 'AF' THEN concat('DEPRECIATION DE', CompteLib)
            ELSE replace(EcritureLib, 'WORKING REPAS', 'REPAS DE TRAVAIL') END AS EcritureLib
FROM ({{transformed_lines}})
