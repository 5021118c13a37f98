WITH RECURSIVE
links AS MATERIALIZED (
    SELECT p.doc_number, min(d.doc_number) AS parent_doc
    FROM gl_posted p
    JOIN (SELECT DISTINCT doc_number FROM gl_posted) d ON d.doc_number::VARCHAR = p.reference
    WHERE d.doc_number <> p.doc_number GROUP BY ALL
),
nodes AS (SELECT doc_number FROM links UNION SELECT parent_doc FROM links),
rooted AS (
    SELECT doc_number, doc_number AS root_doc, 0 AS depth FROM nodes
    WHERE doc_number NOT IN (SELECT doc_number FROM links)
    UNION ALL
    SELECT l.doc_number, root_doc, depth + 1 FROM links l JOIN rooted r ON r.doc_number = parent_doc
)
SELECT doc_number, parent_doc, root_doc, depth, root_doc IS NULL AS looped
FROM nodes LEFT JOIN links USING (doc_number) LEFT JOIN rooted USING (doc_number)
