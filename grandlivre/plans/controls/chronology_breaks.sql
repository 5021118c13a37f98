WITH documents AS (
    SELECT doc_type, doc_number, min(entry_date) AS entry_date FROM gl_posted
    WHERE doc_type IS NOT NULL AND doc_number IS NOT NULL AND entry_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(doc_number) OVER journal AS previous_doc,
       lag(entry_date) OVER journal AS previous_entry_date,
       (previous_entry_date - entry_date)::INTEGER AS days_back
FROM documents
WINDOW journal AS (PARTITION BY doc_type ORDER BY doc_number)
QUALIFY days_back > 0
