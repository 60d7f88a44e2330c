-- uses: clean
SELECT DISTINCT raw_date, CAST(txn_date AS TIMESTAMP) AS txn_date FROM parsed
