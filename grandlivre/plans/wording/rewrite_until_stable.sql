WITH rules AS ({{main_rules}}),
p1 AS MATERIALIZED (
    WITH pending AS (SELECT 'EcritureLib' AS target, text AS label FROM gl_posted)
    FROM ({{rewrite_results}})),
p2 AS MATERIALIZED (
    WITH pending AS (SELECT target, rewritten AS label FROM p1 WHERE rewritten <> p1.label)
    FROM ({{rewrite_results}}) WHERE rewritten <> label),
p3 AS MATERIALIZED (
    WITH pending AS (SELECT target, rewritten AS label FROM p2)
    FROM ({{rewrite_results}}) WHERE rewritten <> label),
p4 AS MATERIALIZED (
    WITH pending AS (SELECT target, rewritten AS label FROM p3)
    FROM ({{rewrite_results}}) WHERE rewritten <> label),
p5 AS MATERIALIZED (
    WITH pending AS (SELECT target, rewritten AS label FROM p4)
    FROM ({{rewrite_results}}) WHERE rewritten <> label)
SELECT p1.label,
       coalesce(p5.rewritten, p4.rewritten, p3.rewritten, p2.rewritten, p1.rewritten) AS final_text,
       list_count([nullif(p1.rewritten, p1.label), p2.label, p3.label, p4.label, p5.label])::INTEGER
           AS changing_passes,
       changing_passes < 5 AS stable
FROM p1
LEFT JOIN p2 ON p2.label = p1.rewritten
LEFT JOIN p3 ON p3.label = p2.rewritten
LEFT JOIN p4 ON p4.label = p3.rewritten
LEFT JOIN p5 ON p5.label = p4.rewritten
