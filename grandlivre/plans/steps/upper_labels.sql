SELECT *, (label).{{full_upper}} AS result
FROM ({{posted_labels}})
