SELECT {{line_columns}} FROM gl_posted
WHERE year(posting_date) >= 2018 AND (year(posting_date) = 2019 OR month(posting_date) > 9)
