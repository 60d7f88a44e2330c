-- uses: clean
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, gl_account, source_file,
  'duplicate_payments' AS __check, 'duplicate_payment_candidate' AS __issue FROM flags WHERE f_dup_pay
UNION ALL
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, gl_account, source_file,
  'referential_integrity', 'orphan_vendor_id' FROM flags WHERE f_orphan
