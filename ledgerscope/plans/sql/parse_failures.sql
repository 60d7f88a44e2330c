-- uses: clean
SELECT DISTINCT source_file, line_no, exported_at, 'amount' AS field, raw_amount AS raw_value, raw_transaction_id AS transaction_id
FROM parsed WHERE raw_amount IS NOT NULL AND regexp_replace(raw_amount, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND amount_raw IS NULL
UNION ALL
SELECT DISTINCT source_file, line_no, exported_at, 'txn_date', raw_date, raw_transaction_id
FROM parsed WHERE raw_date IS NOT NULL AND regexp_replace(raw_date, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') <> '' AND txn_date IS NULL
