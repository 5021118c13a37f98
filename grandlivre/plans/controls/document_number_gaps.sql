WITH numbers AS (
    SELECT DISTINCT doc_type, doc_number FROM gl_posted
    WHERE doc_type IS NOT NULL AND doc_number IS NOT NULL
),
gaps AS (
    SELECT doc_type, lag(doc_number) OVER (PARTITION BY doc_type ORDER BY doc_number) + 1
               AS gap_from,
           doc_number - 1 AS gap_to
    FROM numbers QUALIFY gap_from <= gap_to
)
SELECT g.doc_type, gap_from, gap_to, gap_to - gap_from + 1 AS missing,
       count(DISTINCT k.doc_number) AS parked, missing - parked AS unexplained
FROM gaps g
LEFT JOIN gl_parked k ON k.doc_type = g.doc_type AND k.doc_number BETWEEN gap_from AND gap_to
GROUP BY g.doc_type, gap_from, gap_to
