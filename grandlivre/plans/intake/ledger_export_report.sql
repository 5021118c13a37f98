SELECT file_name, outcome, count(*) AS lines, min(line_id) AS first_line_id,
       CASE WHEN outcome = 'accepted' THEN coalesce(sum(amount), 0) END AS amount
FROM ({{parsed_lines}}) GROUP BY file_name, outcome
