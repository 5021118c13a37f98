WITH rules AS ({{main_rules}}),
pending AS ({{posted_labels}}),
matching AS (
    SELECT seq, sum(lines) AS lines
    FROM rules JOIN (SELECT *, label AS subject FROM pending) USING (target)
    WHERE {{rule_matches}} GROUP BY ALL
),
changing AS (
    SELECT seq, sum(lines) AS lines, count(*) AS labels
    FROM ({{rewrite_states}}) JOIN pending USING (target, label)
    WHERE text_after <> text_before GROUP BY ALL
)
SELECT seq, target, coalesce(m.lines, 0)::BIGINT AS matching_lines,
       coalesce(c.lines, 0)::BIGINT AS changed_lines, coalesce(c.labels, 0) AS changed_labels,
       CASE WHEN c.lines > 0 THEN 'active' WHEN m.lines > 0 THEN 'shadowed' ELSE 'unused' END
           AS status
FROM rules LEFT JOIN matching m USING (seq) LEFT JOIN changing c USING (seq)
WHERE kind <> 'mark'
