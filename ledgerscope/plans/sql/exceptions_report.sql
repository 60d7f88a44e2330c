-- uses: clean
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description, source_file, line_no, exported_at,
  CAST(NULL AS DECIMAL(38,2)) AS control_total, CAST(NULL AS DECIMAL(38,2)) AS actual_total, CAST(NULL AS DECIMAL(38,2)) AS variance,
  CAST(NULL AS BOOLEAN) AS reconciled, 'missing_critical_field' AS __issue, 'completeness' AS __check FROM flags WHERE f_missing
UNION ALL
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description, source_file, line_no, exported_at,
  NULL, NULL, NULL, NULL, 'duplicate_transaction_id', 'uniqueness' FROM flags WHERE f_dup_id
UNION ALL
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description, source_file, line_no, exported_at,
  NULL, NULL, NULL, NULL, 'orphan_vendor_id', 'referential_integrity' FROM flags WHERE f_orphan
UNION ALL
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description, source_file, line_no, exported_at,
  NULL, NULL, NULL, NULL, 'duplicate_payment_candidate', 'duplicate_payments' FROM flags WHERE f_dup_pay
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, gl_account, NULL, NULL, NULL, NULL,
  control_total, actual_total, variance, reconciled, NULL, 'reconciliation' FROM recon WHERE NOT reconciled
