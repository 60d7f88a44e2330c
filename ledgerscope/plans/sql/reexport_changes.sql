WITH r AS (SELECT DISTINCT * FROM ap_postings),
span AS (SELECT source_file, line_no, MIN(exported_at) AS f, MAX(exported_at) AS l FROM r GROUP BY 1, 2 HAVING MIN(exported_at) < MAX(exported_at)),
pair AS (
  SELECT s.source_file, s.line_no, s.f, s.l, o.transaction_id AS o1, n.transaction_id AS n1, o.vendor_id AS o2, n.vendor_id AS n2,
    o.invoice_number AS o3, n.invoice_number AS n3, o.txn_date AS o4, n.txn_date AS n4, o.amount AS o5, n.amount AS n5,
    o.currency AS o6, n.currency AS n6, o.gl_account AS o7, n.gl_account AS n7, o.description AS o8, n.description AS n8
  FROM span s JOIN r o ON o.source_file = s.source_file AND o.line_no = s.line_no AND o.exported_at = s.f
  JOIN r n ON n.source_file = s.source_file AND n.line_no = s.line_no AND n.exported_at = s.l
)
SELECT source_file, CAST(line_no AS BIGINT) AS line_no, CAST(f AS TIMESTAMP) AS first_exported_at, CAST(l AS TIMESTAMP) AS last_exported_at,
  list_filter([CASE WHEN o1 IS DISTINCT FROM n1 THEN 'transaction_id' END, CASE WHEN o2 IS DISTINCT FROM n2 THEN 'vendor_id' END,
    CASE WHEN o3 IS DISTINCT FROM n3 THEN 'invoice_number' END, CASE WHEN o4 IS DISTINCT FROM n4 THEN 'txn_date' END,
    CASE WHEN o5 IS DISTINCT FROM n5 THEN 'amount' END, CASE WHEN o6 IS DISTINCT FROM n6 THEN 'currency' END,
    CASE WHEN o7 IS DISTINCT FROM n7 THEN 'gl_account' END, CASE WHEN o8 IS DISTINCT FROM n8 THEN 'description' END], lambda x: x IS NOT NULL) AS changed_columns,
  o5 AS old_amount, n5 AS new_amount
FROM pair
WHERE o1 IS DISTINCT FROM n1 OR o2 IS DISTINCT FROM n2 OR o3 IS DISTINCT FROM n3 OR o4 IS DISTINCT FROM n4
   OR o5 IS DISTINCT FROM n5 OR o6 IS DISTINCT FROM n6 OR o7 IS DISTINCT FROM n7 OR o8 IS DISTINCT FROM n8
