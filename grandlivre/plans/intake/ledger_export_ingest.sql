SELECT line_id, {{line_columns}} FROM ({{parsed_lines}}) WHERE outcome = 'accepted'
