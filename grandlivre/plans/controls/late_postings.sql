SELECT doc_type, strftime(posting_date, '%Y-%m') AS month, count(*) AS lines,
       count(*) FILTER (entry_date > last_day(posting_date)) AS later_month_lines,
       count(*) FILTER (entry_date < posting_date) AS early_lines,
       list_sort(list(entry_date - posting_date))[(count(*) + 1) // 2]::INTEGER AS median_lag,
       max(entry_date - posting_date)::INTEGER AS max_lag
FROM gl_posted WHERE posting_date IS NOT NULL AND entry_date IS NOT NULL
GROUP BY ALL
