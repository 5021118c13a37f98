SELECT coalesce(strftime(EcritureDate, '%Y-%m'), 'none') AS month, count(*) AS lines,
       count(DISTINCT EcritureNum) AS documents, sum(Debit) AS debit, sum(Credit) AS credit,
       sum(length(concat(JournalLib, PieceRef, EcritureLib)))::BIGINT AS label_length
FROM ({{audit_file}}) GROUP BY ALL
