WITH mapped AS (FROM ({{latest_headers}}) WHERE label_fr IS NOT NULL),
unmapped AS (
    SELECT header_text, count(*) AS lines FROM gl_posted
    WHERE header_text IS NOT NULL AND header_text NOT IN (SELECT doc_header FROM mapped)
    GROUP BY ALL
),
spelled AS (
    SELECT header, (header).{{full_upper}} AS spelling
    FROM (SELECT doc_header AS header FROM mapped UNION SELECT header_text FROM unmapped)
),
coded AS MATERIALIZED ({{single_bytes}}),
nearest AS (
    SELECT header_text, doc_header AS nearest_header, label_fr,
           levenshtein(a.spelling, b.spelling)::INTEGER AS distance
    FROM unmapped JOIN coded a ON a.header = header_text,
         mapped JOIN coded b ON b.header = doc_header
    WHERE distance <= 4
    QUALIFY row_number() OVER (PARTITION BY header_text ORDER BY distance, doc_header) = 1
)
SELECT * FROM unmapped LEFT JOIN nearest USING (header_text)
