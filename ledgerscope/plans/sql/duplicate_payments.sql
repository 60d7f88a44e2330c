-- uses: clean
SELECT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description,
  source_file, line_no, exported_at, 'duplicate_payment_candidate' AS __issue
FROM flags WHERE f_dup_pay
