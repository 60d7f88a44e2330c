-- uses: clean
latest AS (SELECT * FROM clean QUALIFY exported_at = MAX(exported_at) OVER (PARTITION BY source_file, line_no)),
decisions AS (SELECT * FROM review_outcomes QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY reviewed_at DESC, review_id DESC) = 1),
paid AS (
  SELECT vendor_id, invoice_number, amount, COUNT(DISTINCT transaction_id) AS payments,
    COUNT(DISTINCT transaction_id) FILTER (WHERE transaction_id IN (SELECT transaction_id FROM decisions WHERE outcome = 'confirmed_duplicate')) AS confirmed
  FROM latest WHERE vendor_id <> '' AND amount > 0 AND transaction_id <> '' GROUP BY ALL
)
SELECT p.vendor_id, invoice_number, amount, v.vendor_name, payments, confirmed, least(confirmed, payments - 1) AS overpaid,
  CAST(least(confirmed, payments - 1) * amount AS DECIMAL(38,2)) AS claim_amount
FROM paid p LEFT JOIN vendors_clean v ON v.vendor_id = p.vendor_id WHERE least(confirmed, payments - 1) >= 1
