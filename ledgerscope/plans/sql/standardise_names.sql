-- uses: clean
SELECT DISTINCT vendor_name AS raw_name, clean_name AS vendor_name FROM v_named
