-- uses: clean
SELECT strftime(txn_date, '%Y-%m') AS month, gl_account, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_spend, COUNT(*) AS n_txns
FROM clean WHERE txn_date IS NOT NULL AND amount IS NOT NULL AND gl_account IS NOT NULL GROUP BY 1, 2
