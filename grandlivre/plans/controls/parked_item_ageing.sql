SELECT doc_number, count(*) AS lines, count(*) - count(amount) AS noted_lines,
       {{debit_and_credit}}, min(entry_date) AS first_entry,
       (DATE '2019-12-31' - min(entry_date))::INTEGER AS age_days
FROM ({{combine_entries}}) WHERE source = 'parked'
GROUP BY doc_number
