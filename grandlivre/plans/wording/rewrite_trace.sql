WITH rules AS ({{main_rules}}),
pending AS (SELECT 'EcritureLib' AS target, text AS label FROM gl_posted)
SELECT label, (row_number() OVER (PARTITION BY label ORDER BY seq))::INTEGER AS step, seq,
       text_before, text_after
FROM ({{rewrite_states}}) WHERE text_after <> text_before
