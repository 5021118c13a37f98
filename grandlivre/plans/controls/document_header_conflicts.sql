WITH cells AS (
    SELECT doc_number,
           unnest(['doc_type', 'header_text', 'reference', 'posting_date', 'document_date',
                   'entry_date']) AS field_name,
           unnest([doc_type, header_text, reference, posting_date::VARCHAR,
                   document_date::VARCHAR, entry_date::VARCHAR]) AS value
    FROM gl_posted WHERE doc_number IS NOT NULL
),
counted AS (SELECT *, count(*) AS lines FROM cells GROUP BY ALL)
SELECT doc_number, field_name, count(*) AS value_count,
       first(value ORDER BY lines DESC, value NULLS LAST) AS usual_value,
       (sum(lines) - max(lines))::BIGINT AS other_lines
FROM counted GROUP BY ALL HAVING count(*) > 1
