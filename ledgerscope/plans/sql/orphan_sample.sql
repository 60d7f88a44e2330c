-- uses: clean
SELECT transaction_id, vendor_id, amount FROM clean
WHERE vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.vendor_id = clean.vendor_id)
ORDER BY transaction_id ASC NULLS LAST, vendor_id ASC NULLS LAST, amount ASC NULLS LAST
LIMIT 10
