-- uses: clean
SELECT source_file, line_no, exported_at, transaction_id, vendor_id FROM parsed
