SELECT vendor_no, vendor_name FROM ({{latest_vendors}})
