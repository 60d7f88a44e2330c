-- uses: clean
months AS (SELECT month, row_number() OVER (ORDER BY month) AS nr FROM (SELECT DISTINCT strftime(exported_at, '%Y-%m') AS month FROM clean)),
as_of AS (
  SELECT m.month, m.nr, c.* FROM months m JOIN clean c ON strftime(c.exported_at, '%Y-%m') <= m.month
  QUALIFY c.exported_at = MAX(c.exported_at) OVER (PARTITION BY m.month, c.source_file, c.line_no)
),
judged AS (
  SELECT month, nr, source_file, line_no, unnest(list_filter([
    CASE WHEN transaction_id IS NULL OR vendor_id IS NULL OR txn_date IS NULL OR amount IS NULL THEN 'completeness' END,
    CASE WHEN transaction_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY month, transaction_id) > 1 THEN 'uniqueness' END,
    CASE WHEN vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT vendor_id FROM known) THEN 'referential_integrity' END,
    CASE WHEN vendor_id IS NOT NULL AND amount IS NOT NULL AND COUNT(*) OVER (PARTITION BY month, vendor_id, invoice_number, amount) > 1
      THEN 'duplicate_payments' END], lambda x: x IS NOT NULL)) AS __check
  FROM as_of
)
SELECT source_file, line_no, __check, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS n_audits,
  MAX(nr) = (SELECT MAX(nr) FROM months) AS is_open
FROM judged GROUP BY source_file, line_no, __check
