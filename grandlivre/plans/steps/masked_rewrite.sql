WITH rules AS (FROM ({{main_rules}}) WHERE kind IN ('mark', 'masked', 'masked_regex')),
pending AS ({{posted_labels}})
SELECT target, label, lines, rewritten AS result
FROM pending JOIN ({{rewrite_results}}) USING (target, label)
