WITH RECURSIVE
links AS MATERIALIZED (
    SELECT unnest([vendor_a, vendor_b]) AS vendor_no, unnest([vendor_b, vendor_a]) AS other
    FROM ({{similar_vendor_names}})
),
reach AS (
    SELECT vendor_no, vendor_no AS origin, vendor_name FROM ({{latest_vendors}})
    UNION
    SELECT other, origin, vendor_name FROM reach JOIN links USING (vendor_no)
)
SELECT vendor_no, min(origin) AS cluster_id, first(vendor_name ORDER BY origin) AS cluster_name,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY vendor_no
