-- uses: clean
latest AS (SELECT * FROM clean QUALIFY exported_at = MAX(exported_at) OVER (PARTITION BY source_file, line_no)),
postings AS (
  SELECT DISTINCT transaction_id, vendor_id, CAST(txn_date AS DATE) AS day, amount FROM latest
  WHERE transaction_id <> '' AND vendor_id <> '' AND txn_date IS NOT NULL AND amount >= 10000
),
accounts AS (
  SELECT change_id, changed_at, regexp_replace(vendor_id, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS vendor_id,
    upper(regexp_replace(bank_account, '[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+', '', 'g')) AS account
  FROM vendor_bank_history
),
steps AS (
  SELECT *, lag(account) OVER (PARTITION BY vendor_id ORDER BY changed_at, change_id) AS old_account
  FROM accounts WHERE vendor_id <> '' AND account <> ''
)
SELECT change_id, s.vendor_id, changed_at, old_account, account AS new_account, COUNT(*) AS n_payments,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount, MIN(day) AS first_day
FROM steps s JOIN postings p ON p.vendor_id = s.vendor_id AND day >= CAST(changed_at AS DATE) AND day <= CAST(changed_at AS DATE) + 30
WHERE old_account <> account GROUP BY ALL
