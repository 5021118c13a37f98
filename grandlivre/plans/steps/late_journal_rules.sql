WITH rules AS (FROM label_rules WHERE profile = 'current' AND phase = 2),
pending AS ({{posted_labels}})
SELECT target, label, lines, rewritten AS result
FROM pending JOIN ({{rewrite_results}}) USING (target, label)
