-- uses: clean
SELECT 'check' AS level, name, SUM(n) AS rows FROM (
  SELECT 'completeness' AS name, COUNT(*) FILTER (WHERE f_missing) AS n FROM flags
  UNION ALL SELECT 'uniqueness', COUNT(*) FILTER (WHERE f_dup_id) FROM flags
  UNION ALL SELECT 'referential_integrity', COUNT(*) FILTER (WHERE f_orphan) FROM flags
  UNION ALL SELECT 'duplicate_payments', COUNT(*) FILTER (WHERE f_dup_pay) FROM flags
  UNION ALL SELECT 'reconciliation', COUNT(*) FROM recon WHERE NOT reconciled
) GROUP BY name HAVING SUM(n) > 0
UNION ALL
SELECT 'issue', name, SUM(n) FROM (
  SELECT 'missing_critical_field' AS name, COUNT(*) FILTER (WHERE f_missing) AS n FROM flags
  UNION ALL SELECT 'duplicate_transaction_id', COUNT(*) FILTER (WHERE f_dup_id) FROM flags
  UNION ALL SELECT 'orphan_vendor_id', COUNT(*) FILTER (WHERE f_orphan) FROM flags
  UNION ALL SELECT 'duplicate_payment_candidate', COUNT(*) FILTER (WHERE f_dup_pay) FROM flags
  UNION ALL SELECT NULL, COUNT(*) FROM recon WHERE NOT reconciled
) GROUP BY name HAVING SUM(n) > 0
