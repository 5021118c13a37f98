WITH rules AS ({{main_rules}}), pending AS ({{posted_labels}})
SELECT target, label, lines, (rewritten).{{full_upper}} AS translated,
       replace(translated, 'WORKING REPAS', 'REPAS DE TRAVAIL') AS result
FROM pending JOIN ({{rewrite_results}}) USING (target, label)
