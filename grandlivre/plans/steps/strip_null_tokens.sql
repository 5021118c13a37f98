SELECT *, replace(label, ' NaT ', '').replace(' NAN ', '').replace(' nan ', '')
           .replace(' nannan ', '') AS result
FROM ({{posted_labels}})
