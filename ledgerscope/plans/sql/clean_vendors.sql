-- uses: clean
SELECT vendor_id, vendor_name, category FROM vendors_clean
