SELECT vendor_id, vendor_name, category, source_file, CAST(line_no AS BIGINT) AS line_no FROM vendor_master
