SELECT *,
       coalesce(regexp_replace(text, ' +', ' ', 'g'), made_up_label) AS EcritureLib,
       '' AS EcritureLet, '' AS DateLet, '' AS ldevise
FROM ({{mapped_lines}})
