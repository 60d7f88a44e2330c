SELECT DISTINCT transaction_id, vendor_id, invoice_number, txn_date, amount, currency, gl_account, description,
  source_file, CAST(line_no AS BIGINT) AS line_no, CAST(exported_at AS TIMESTAMP) AS exported_at
FROM ap_postings
