-- uses: clean
SELECT 'transactions' AS table_name, COUNT(*) AS rows FROM clean
UNION ALL
SELECT 'vendors', COUNT(*) FROM vendors_clean
