WITH symbols AS (
    SELECT target, label, lines, unnest(string_split((label).{{full_upper}}, '')) AS symbol
    FROM ({{posted_labels}})
),
lost AS (
    SELECT *, count(*) AS repeats FROM symbols
    WHERE regexp_matches(symbol, '[^A-Za-z0-9\-{{white_space}}ÉÔÀÈÛ]') GROUP BY ALL
)
SELECT target, unicode(symbol) AS code_point, symbol, sum(lines * repeats)::BIGINT AS occurrences,
       sum(lines)::BIGINT AS lines
FROM lost GROUP BY ALL
