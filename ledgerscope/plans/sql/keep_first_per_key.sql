-- uses: clean
SELECT vendor_id, vendor_name, category, source_file, line_no FROM v_ranked WHERE rn = 1
