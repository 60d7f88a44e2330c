-- uses: clean
SELECT v.vendor_name, CAST(SUM(c.amount) AS DECIMAL(38,2)) AS total_spend, COUNT(*) AS n_txns
FROM clean c JOIN vendors_clean v ON c.vendor_id = v.vendor_id
WHERE c.amount IS NOT NULL
GROUP BY v.vendor_name
ORDER BY total_spend DESC, n_txns DESC, v.vendor_name ASC NULLS LAST
LIMIT 20
