WITH rules AS ({{main_rules}}),
pending AS ({{posted_labels}}),
changes AS MATERIALIZED (FROM ({{rewrite_states}}) WHERE text_after <> text_before),
fed AS (
    SELECT target, label, seq AS fed_seq, kind, pattern, literal_start
    FROM (SELECT *, label AS subject FROM changes) JOIN rules USING (seq, target)
    WHERE NOT {{rule_matches}}
),
feeders AS (
    SELECT target, label, fed_seq, min(seq) AS feeder_seq
    FROM fed JOIN (SELECT *, text_after AS subject FROM changes) USING (target, label)
    WHERE {{rule_matches}} GROUP BY ALL
)
SELECT feeder_seq, fed_seq, target, count(*) AS labels, sum(lines)::BIGINT AS lines,
       min(label) AS example
FROM feeders JOIN pending USING (target, label) GROUP BY ALL
