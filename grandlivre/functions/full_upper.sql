-- Method chain for upper-casing with the one-to-many mappings that DuckDB's upper() lacks.
replace('ß', 'SS').replace('ﬀ', 'FF').replace('ﬁ', 'FI').replace('ﬂ', 'FL').upper()
