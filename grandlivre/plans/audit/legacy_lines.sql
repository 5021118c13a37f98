WITH laid_out AS (
    SELECT *,
           regexp_replace(coalesce(text, made_up_label), '\A\p{Nd}+', '') AS EcritureLib,
           assignment AS EcritureLet,
           CASE WHEN assignment IS NULL THEN '' ELSE strftime(entry_date, '%Y%m%d') END AS DateLet,
           '' AS ldevise
    FROM ({{mapped_lines}})
),
profile_rules AS (FROM label_rules WHERE profile = 'legacy')
FROM ({{translated_wording}})
