WITH rules AS ({{main_rules}}),
pending AS (FROM ({{posted_labels}}) WHERE target = 'EcritureLib'),
untouched AS (
    SELECT label, lines, [(w).{{full_upper}} FOR w IN regexp_extract_all(label, '\pL+')] AS parts
    FROM ({{rewrite_results}}) JOIN pending USING (label) WHERE rewritten = label
),
phrases AS (
    SELECT DISTINCT label, lines, words, array_to_string(parts[i:i + words - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM untouched),
         (VALUES (1), (2), (3)) sizes(words)
    WHERE i + words - 1 <= len(parts)
)
SELECT phrase, words, sum(lines)::BIGINT AS lines, count(*) AS labels
FROM phrases GROUP BY ALL HAVING sum(lines) >= 5
