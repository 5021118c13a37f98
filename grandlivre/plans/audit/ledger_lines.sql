SELECT * FROM ({{combine_entries}}) WHERE amount IS NOT NULL
