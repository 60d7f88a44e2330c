-- uses: clean
SELECT vendor_name, COUNT(DISTINCT vendor_id) AS n_ids, list_sort(list(DISTINCT vendor_id)) AS vendor_ids
FROM vendors_clean WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL AND vendor_name <> ''
GROUP BY vendor_name HAVING COUNT(DISTINCT vendor_id) > 1
