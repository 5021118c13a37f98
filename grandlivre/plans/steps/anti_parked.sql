SELECT {{line_columns}} FROM ({{combine_entries}}) WHERE source = 'parked'
