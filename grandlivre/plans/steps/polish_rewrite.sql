WITH rules AS (FROM label_rules WHERE profile = 'current' AND phase = 3),
pending AS (
    SELECT target, label AS spelling, (label).{{full_upper}} AS label, lines
    FROM ({{posted_labels}})
)
SELECT target, spelling AS label, lines, rewritten AS result
FROM pending JOIN ({{rewrite_results}}) USING (target, label)
