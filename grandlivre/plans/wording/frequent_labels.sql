SELECT text AS label, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM gl_posted WHERE text IS NOT NULL GROUP BY text
QUALIFY estimated_lines * 1000 >= total_lines
