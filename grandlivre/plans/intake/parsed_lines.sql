WITH split AS (
    SELECT *, regexp_replace(raw_line, '\A\x{FEFF}', '') AS line,
           [nullif(c, '') FOR c IN string_split(line, chr(9))] AS cells
    FROM gl_export_lines
),
parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(c, '[0-9]{1,18}(\.0)?')
                 THEN split_part(c, '.', 1)::BIGINT END FOR c IN cells] AS numbers,
           [CASE WHEN regexp_full_match(c, '[0-9]{8}') AND c[5:] >= '1900'
                 THEN try_strptime(c, '%d%m%Y')::DATE END FOR c IN cells] AS days
    FROM split
)
SELECT line_id, file_name, numbers[1] AS doc_number, cells[2] AS doc_type, cells[3] AS header_text,
       days[4] AS posting_date, days[5] AS document_date, days[6] AS entry_date,
       numbers[7] AS gl_account, numbers[8] AS offset_acct, cells[9] AS reference,
       cells[10] AS text,
       CASE WHEN regexp_full_match(cells[11], '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            THEN cells[11]::DECIMAL(18, 2) END AS amount,
       cells[12] AS assignment,
       CASE WHEN line = '' OR line ^@ 'Document Number' OR line ^@ '**' THEN 'skipped'
            WHEN len(cells) <> 12 THEN 'field_count'
            WHEN cells[1] IS NOT NULL AND doc_number IS NULL THEN 'doc_number'
            WHEN cells[4] IS NOT NULL AND posting_date IS NULL THEN 'posting_date'
            WHEN cells[5] IS NOT NULL AND document_date IS NULL THEN 'document_date'
            WHEN cells[6] IS NOT NULL AND entry_date IS NULL THEN 'entry_date'
            WHEN cells[7] IS NOT NULL AND gl_account IS NULL THEN 'gl_account'
            WHEN cells[8] IS NOT NULL AND offset_acct IS NULL THEN 'offset_acct'
            WHEN cells[11] IS NOT NULL AND amount IS NULL THEN 'amount'
            ELSE 'accepted' END AS outcome
FROM parsed
