-- uses: clean
months AS (SELECT DISTINCT strftime(exported_at, '%Y-%m') AS month FROM clean),
as_of AS (
  SELECT m.month, c.* FROM months m JOIN clean c ON strftime(c.exported_at, '%Y-%m') <= m.month
  QUALIFY c.exported_at = MAX(c.exported_at) OVER (PARTITION BY m.month, c.source_file, c.line_no)
),
judged AS (
  SELECT month, vendor_id, amount,
    (transaction_id IS NULL OR vendor_id IS NULL OR txn_date IS NULL OR amount IS NULL) AS missing,
    (transaction_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY month, transaction_id) > 1) AS repeated_id,
    (vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM known)) AS orphan,
    (vendor_id IS NOT NULL AND amount IS NOT NULL AND COUNT(*) OVER (PARTITION BY month, vendor_id, invoice_number, amount) > 1) AS repeated_payment
  FROM as_of
)
SELECT month, COUNT(*) AS total_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS total_spend,
  COUNT(DISTINCT vendor_id) AS distinct_vendors, COUNT(*) FILTER (WHERE missing) AS missing_field_rows,
  COUNT(*) FILTER (WHERE repeated_id) AS duplicate_ids, COUNT(*) FILTER (WHERE orphan) AS orphan_vendor_rows,
  COUNT(*) FILTER (WHERE repeated_payment) AS duplicate_payment_candidates
FROM judged GROUP BY month
