WITH {{ledger_and_maps}}
SELECT EcritureLib, count(DISTINCT text) AS source_texts, count(*) AS lines,
       min(text) AS first_text, max(text) AS last_text
FROM ({{finished_lines}}) WHERE text IS NOT NULL AND EcritureLib IS NOT NULL
GROUP BY ALL HAVING source_texts > 1
