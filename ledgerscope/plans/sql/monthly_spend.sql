-- uses: clean
SELECT strftime(txn_date, '%Y-%m') AS month, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_spend
FROM clean WHERE txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1
