-- uses: clean
SELECT column_name, CAST(round_even(100.0 * CAST(n AS DECIMAL(38,10)) / NULLIF(total, 0), 2) AS DOUBLE) AS completeness_pct
FROM (
  SELECT 'transaction_id' AS column_name, COUNT(transaction_id) AS n, COUNT(*) AS total FROM clean
  UNION ALL SELECT 'vendor_id', COUNT(vendor_id), COUNT(*) FROM clean
  UNION ALL SELECT 'txn_date', COUNT(txn_date), COUNT(*) FROM clean
  UNION ALL SELECT 'amount', COUNT(amount), COUNT(*) FROM clean
)
