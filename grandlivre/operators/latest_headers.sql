SELECT * FROM header_map
WHERE doc_header IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doc_header ORDER BY ord DESC) = 1
