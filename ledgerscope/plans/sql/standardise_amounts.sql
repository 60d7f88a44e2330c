-- uses: clean
SELECT DISTINCT raw_amount, CAST(amount_raw AS DECIMAL(18,2)) AS amount FROM parsed
