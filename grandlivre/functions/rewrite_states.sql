-- The text of every label in a relation pending(target, label) after each rule in a relation rules.
WITH RECURSIVE
turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY seq) AS turn,
           regexp_extract(pattern, '\A[^.+()]*') AS opening
    FROM rules
),
states AS (
    SELECT DISTINCT target, label, 0::BIGINT AS turn, NULL::BIGINT AS seq,
           label AS text_before, label AS text_after, label AS remembered
    FROM pending WHERE label IS NOT NULL
    UNION ALL
    SELECT s.target, label, t.turn, t.seq, s.text_after,
           CASE WHEN kind = 'mark' OR NOT contains(s.text_after, opening) THEN s.text_after
                WHEN kind = 'literal' OR kind = 'masked' AND contains(remembered, pattern)
                    THEN replace(s.text_after, pattern, replacement)
                WHEN kind = 'masked' THEN s.text_after
                WHEN kind = 'regex' OR regexp_matches(remembered, pattern)
                    THEN regexp_replace(s.text_after, pattern, replace(replacement, '\', '\\'), 'g')
                ELSE s.text_after END,
           CASE WHEN kind = 'mark' THEN s.text_after ELSE remembered END
    FROM states s JOIN turns t ON t.target = s.target AND t.turn = s.turn + 1
)
SELECT * FROM states
