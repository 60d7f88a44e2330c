-- uses: clean
SELECT vendor_id, invoice_number, amount, COUNT(*) AS occurrences
FROM clean WHERE amount IS NOT NULL
GROUP BY vendor_id, invoice_number, amount HAVING COUNT(*) > 1
ORDER BY occurrences DESC, vendor_id ASC NULLS LAST, invoice_number ASC NULLS LAST, amount ASC NULLS LAST
LIMIT 10
