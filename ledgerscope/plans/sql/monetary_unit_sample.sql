-- uses: clean
latest AS (SELECT * FROM clean QUALIFY exported_at = MAX(exported_at) OVER (PARTITION BY source_file, line_no)),
running AS (
  SELECT source_file, line_no, transaction_id, vendor_id, amount,
    CAST(SUM(amount) OVER (ORDER BY source_file, line_no ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS cumulative_amount
  FROM latest WHERE amount > 0
),
points AS (SELECT CAST(50000 + 100000 * k AS DECIMAL(38,2)) AS p FROM range(0, (SELECT CAST(MAX(cumulative_amount) / 100000 + 2 AS BIGINT) FROM running)) r(k))
SELECT source_file, line_no, transaction_id, vendor_id, amount, cumulative_amount, COUNT(*) AS hits
FROM running JOIN points ON p > cumulative_amount - amount AND p <= cumulative_amount GROUP BY ALL
