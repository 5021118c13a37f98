WITH RECURSIVE
members AS MATERIALIZED (
    SELECT DISTINCT gl_account, assignment, doc_number FROM gl_posted
    WHERE amount IS NOT NULL AND doc_number IS NOT NULL AND assignment <> ''
    QUALIFY sum(amount) OVER (PARTITION BY gl_account, assignment) = 0
),
links AS MATERIALIZED (
    SELECT DISTINCT a.doc_number, b.doc_number AS other
    FROM members a JOIN members b USING (gl_account, assignment) WHERE a.doc_number <> b.doc_number
),
reach AS (
    SELECT doc_number, doc_number AS origin FROM links GROUP BY ALL HAVING doc_number < min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (doc_number)
)
SELECT doc_number, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY doc_number
