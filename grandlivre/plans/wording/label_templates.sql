WITH texts AS (
    SELECT text, gl_account, count(*) OVER (PARTITION BY text) AS uses,
           (text).{{full_upper}}.regexp_replace('[0-9]+', '#', 'g')
               .regexp_replace('[{{white_space}}]+', ' ', 'g').trim(' ') AS template
    FROM gl_posted WHERE text IS NOT NULL
)
SELECT template, count(*) AS lines, count(DISTINCT text) AS variants,
       count(DISTINCT gl_account) AS accounts, first(text ORDER BY uses DESC, text) AS usual_text
FROM texts GROUP BY ALL
