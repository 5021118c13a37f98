SELECT 'AN' AS JournalCode, 'A NOVEAU' AS JournalLib, 'AN000001' AS EcritureNum,
       DATE '2018-10-28' AS EcritureDate,
       coalesce(fr_map::VARCHAR, '<NA>') || gl_account AS CompteNum,
       coalesce(fr_label, gl_account::VARCHAR) AS CompteLib,
       '' AS CompAuxNum, '' AS CompAuxLib, '' AS PieceRef, EcritureDate AS PieceDate,
       '' AS EcritureLib,
       (CASE WHEN balance > 0 THEN balance ELSE 0 END)::DECIMAL(18, 2) AS Debit,
       (CASE WHEN balance < 0 THEN balance ELSE 0 END)::DECIMAL(18, 2) AS Credit,
       '' AS EcritureLet, '' AS DateLet, EcritureDate AS ValidDate, '' AS MontantDevise,
       '' AS ldevise
FROM opening_balances LEFT JOIN ({{latest_accounts}}) ON account = gl_account
WHERE balance IS NOT NULL
