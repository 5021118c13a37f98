SELECT * FROM vendor_map
WHERE vendor_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vendor_no ORDER BY ord DESC) = 1
