-- uses: clean
SELECT r.gl_account, r.control_total, r.actual_total, r.variance, r.reconciled,
  COALESCE(f.m, 0) AS missing_rows, COALESCE(f.d, 0) AS duplicate_id_rows, COALESCE(f.o, 0) AS orphan_rows, COALESCE(f.p, 0) AS duplicate_payment_rows
FROM recon r LEFT JOIN (
  SELECT gl_account, COUNT(*) FILTER (WHERE f_missing) AS m, COUNT(*) FILTER (WHERE f_dup_id) AS d,
    COUNT(*) FILTER (WHERE f_orphan) AS o, COUNT(*) FILTER (WHERE f_dup_pay) AS p
  FROM flags WHERE gl_account IS NOT NULL GROUP BY gl_account) f ON f.gl_account = r.gl_account
