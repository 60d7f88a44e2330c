-- uses: clean
SELECT vendor_id, COUNT(*) AS n_txns, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_spend,
  COUNT(*) FILTER (WHERE f_missing) AS missing_rows, COUNT(*) FILTER (WHERE f_dup_id) AS duplicate_id_rows,
  COUNT(*) FILTER (WHERE f_dup_pay) AS duplicate_payment_rows, bool_or(f_orphan) AS is_orphan
FROM flags WHERE vendor_id IS NOT NULL GROUP BY vendor_id
