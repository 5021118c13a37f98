-- The rows of a relation named spelled, with their column spelling in one byte per code point,
-- because DuckDB's levenshtein() counts bytes. It serves for up to 127 different characters.
WITH characters AS (SELECT DISTINCT unnest(string_split(spelling, '')) AS symbol FROM spelled),
codes AS (
    SELECT symbol, chr((row_number() OVER (ORDER BY symbol))::INTEGER) AS code
    FROM characters WHERE symbol <> ''
)
SELECT * REPLACE (translate(spelling, (SELECT string_agg(symbol, '' ORDER BY symbol) FROM codes),
                            (SELECT string_agg(code, '' ORDER BY symbol) FROM codes)) AS spelling)
FROM spelled
