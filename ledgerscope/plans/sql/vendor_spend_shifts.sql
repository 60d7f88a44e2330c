-- uses: clean
ledger AS (
  SELECT * FROM clean c
  QUALIFY exported_at = max(exported_at) OVER (PARTITION BY source_file, line_no)
),
spent AS (
  SELECT vendor_id, date_trunc('month', txn_date) AS month, sum(amount) AS spend FROM ledger
  WHERE vendor_id IS NOT NULL AND amount IS NOT NULL AND txn_date <= exported_at GROUP BY ALL
),
months AS (
  SELECT vendor_id, unnest(generate_series(min(month), (SELECT date_trunc('month', max(exported_at)) FROM ledger), INTERVAL 1 MONTH)) AS month
  FROM spent GROUP BY vendor_id
),
levels AS (
  SELECT vendor_id, m.month, CAST(COALESCE(spend, 0) * 100 AS HUGEINT) AS pence FROM months m LEFT JOIN spent s USING (vendor_id, month)
),
-- Pettitt's statistic after each month: pairs of an earlier and a later month, by which of them spent more.
split AS (
  SELECT a.vendor_id, a.month,
    (SELECT abs(sum(sign(x.pence - y.pence))) FROM levels x JOIN levels y ON y.vendor_id = x.vendor_id AND x.month <= a.month AND y.month > a.month
     WHERE x.vendor_id = a.vendor_id) AS k
  FROM levels a
),
best AS (
  SELECT vendor_id, month, k FROM split WHERE k IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY k DESC, month) = 1
),
summed AS (
  SELECT b.vendor_id, b.month, b.k, count(*) AS n, count(*) FILTER (l.month <= b.month) AS t,
    COALESCE(sum(pence) FILTER (l.month <= b.month), 0) AS before, COALESCE(sum(pence) FILTER (l.month > b.month), 0) AS after
  FROM best b JOIN levels l USING (vendor_id) GROUP BY ALL
),
tested AS (
  SELECT *, round(least(1, 2 * exp(-6.0 * k * k / (power(n, 3) + power(n, 2)))), 6) AS p_value FROM summed
)
SELECT vendor_id, vendor_name, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS month, t AS months_before, n - t AS months_after,
  CAST(sign(before) * ((2 * abs(before) + t) // (2 * t)) / 100 AS DECIMAL(38,2)) AS spend_before,
  CAST(sign(after) * ((2 * abs(after) + n - t) // (2 * (n - t))) / 100 AS DECIMAL(38,2)) AS spend_after,
  p_value
FROM tested LEFT JOIN vendors_clean USING (vendor_id) WHERE p_value <= 0.01
