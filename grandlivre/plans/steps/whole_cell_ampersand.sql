SELECT *, CASE WHEN label IN ('&', ' & ') THEN ' ET ' ELSE label END AS result
FROM ({{posted_labels}})
