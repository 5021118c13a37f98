WITH places AS (
    SELECT seq, target, pattern, label, lines, unnest(range(1, length(label) + 1)) AS i
    FROM ({{main_rules}}) JOIN ({{posted_labels}}) USING (target)
    WHERE kind IN ('literal', 'masked') AND contains(label, pattern)
),
inside AS (
    SELECT DISTINCT seq, target, pattern, label, lines FROM places
    WHERE substr(label, i, length(pattern)) = pattern
      AND (regexp_full_match(substr(' ' || label, i, 2), '\pL\pL')
           OR regexp_full_match(substr(label, i + length(pattern) - 1, 2), '\pL\pL'))
)
SELECT seq, target, pattern, count(*) AS labels, sum(lines)::BIGINT AS lines, min(label) AS example
FROM inside GROUP BY ALL
