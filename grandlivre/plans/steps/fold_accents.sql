SELECT *, translate(label, 'ÉÔÀÈÛ', 'EOAEU') AS result
FROM ({{posted_labels}})
