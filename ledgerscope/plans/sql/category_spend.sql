-- uses: clean
SELECT v.category, CAST(SUM(c.amount) AS DECIMAL(38,2)) AS total_spend, COUNT(*) AS n_txns, COUNT(DISTINCT c.vendor_id) AS n_vendors
FROM clean c JOIN vendors_clean v ON c.vendor_id = v.vendor_id WHERE c.amount IS NOT NULL GROUP BY v.category
