-- uses: clean
SELECT p.source_file,
  COUNT(*) AS rows,
  COUNT(DISTINCT p.exported_at) AS deliveries,
  COUNT(*) FILTER (WHERE p.a IS NULL OR p.a = '') AS amount_missing,
  COUNT(*) FILTER (WHERE NOT (p.a IS NULL OR p.a = '') AND p.amount_raw IS NULL) AS amount_invalid,
  COUNT(*) FILTER (WHERE p.dd IS NULL OR p.dd = '') AS date_missing,
  COUNT(*) FILTER (WHERE NOT (p.dd IS NULL OR p.dd = '') AND p.txn_date IS NULL) AS date_invalid,
  COUNT(*) FILTER (WHERE p.vendor_id IS NULL OR p.vendor_id = '') AS vendor_missing,
  COUNT(*) - MAX(dr.n_distinct) AS repeated_rows
FROM (SELECT parsed.*, regexp_replace(raw_amount, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS a,
        regexp_replace(raw_date, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS dd FROM parsed) p
JOIN (SELECT source_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM ap_postings) GROUP BY source_file) dr
  ON dr.source_file = p.source_file
GROUP BY p.source_file
