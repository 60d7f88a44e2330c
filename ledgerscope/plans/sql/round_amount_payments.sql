-- uses: clean
SELECT source_file, line_no, exported_at, transaction_id, vendor_id, gl_account, amount, txn_date,
  CAST(CASE WHEN amount % 1000000000 = 0 THEN 1000000000 WHEN amount % 100000000 = 0 THEN 100000000
    WHEN amount % 10000000 = 0 THEN 10000000 WHEN amount % 1000000 = 0 THEN 1000000 WHEN amount % 100000 = 0 THEN 100000
    WHEN amount % 10000 = 0 THEN 10000 WHEN amount % 1000 = 0 THEN 1000 ELSE 100 END AS BIGINT) AS round_to
FROM clean WHERE amount IS NOT NULL AND abs(amount) >= 100 AND amount % 100 = 0
