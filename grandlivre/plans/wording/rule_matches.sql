-- Whether the rule in the columns kind and pattern matches the text in the column subject.
CASE WHEN kind IN ('literal', 'masked') THEN contains(subject, pattern)
     WHEN contains(subject, literal_start) THEN regexp_matches(subject, pattern)
     ELSE false END
