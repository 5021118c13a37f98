WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT 'posted' AS source, 1 AS real_row, {{line_columns}} FROM gl_posted
        UNION ALL BY NAME
        SELECT 'parked' AS source, 1 AS real_row, {{line_columns}} FROM gl_parked
        UNION ALL BY NAME
        SELECT unnest(['posted', 'parked']) AS source
    )
),
cells AS (
    SELECT *, column_name IN ('doc_type', 'header_text', 'reference', 'text', 'assignment')
               AS is_text
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({{line_columns}}))
)
SELECT source, column_name, count(real_row) AS lines, count(real_row) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, '[{{white_space}}]*')) END
           AS blank_count,
       CASE WHEN is_text THEN count(*) FILTER (regexp_full_match(cell, '\pN+')) END
           AS numeric_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM cells GROUP BY source, column_name, is_text
