-- uses: clean
SELECT source_file, line_no, exported_at, transaction_id, vendor_id, gl_account, amount, txn_date, dayname(txn_date) AS weekday
FROM clean WHERE txn_date IS NOT NULL AND dayofweek(txn_date) IN (0, 6)
