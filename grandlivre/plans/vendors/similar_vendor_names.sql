WITH spelled AS (
    SELECT vendor_no, vendor_name,
           regexp_replace((vendor_name).{{full_upper}}, '[^\pL\pN]', '', 'g') AS spelling
    FROM ({{latest_vendors}}) WHERE spelling <> ''
),
names AS MATERIALIZED ({{single_bytes}})
SELECT a.vendor_no AS vendor_a, b.vendor_no AS vendor_b, a.vendor_name AS name_a,
       b.vendor_name AS name_b, levenshtein(a.spelling, b.spelling)::INTEGER AS distance
FROM names a
JOIN names b ON a.vendor_no < b.vendor_no AND abs(length(a.spelling) - length(b.spelling)) <= 2
WHERE distance <= 2
