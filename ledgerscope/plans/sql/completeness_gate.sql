-- uses: clean
present AS (
  SELECT source_file, exported_at, COUNT(*) AS n, COUNT(transaction_id) AS a, COUNT(vendor_id) AS b, COUNT(txn_date) AS c, COUNT(amount) AS d
  FROM clean GROUP BY ALL
)
SELECT source_file, exported_at, n AS rows, round_even(100.0::DOUBLE * least(a, b, c, d) / n, 2) AS min_pct,
  list_filter([CASE WHEN a * 100 <= n * 95 THEN 'transaction_id' END, CASE WHEN b * 100 <= n * 95 THEN 'vendor_id' END,
    CASE WHEN c * 100 <= n * 95 THEN 'txn_date' END, CASE WHEN d * 100 <= n * 95 THEN 'amount' END], lambda x: x IS NOT NULL) AS failed_fields,
  least(a, b, c, d) * 100 > n * 95 AS accepted
FROM present
