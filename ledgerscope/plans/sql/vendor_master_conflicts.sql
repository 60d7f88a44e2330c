-- uses: clean
SELECT vendor_id, COUNT(*) AS n_lines, COUNT(DISTINCT clean_name) AS n_names,
  arg_min(source_file, rn) AS kept_source_file, arg_min(line_no, rn) AS kept_line_no, arg_min(clean_name, rn) AS kept_name
FROM v_named WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING COUNT(*) > 1
