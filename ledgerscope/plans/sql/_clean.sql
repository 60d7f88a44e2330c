-- Clean ledger and clean vendor master, stated directly from the cleaning rules.
-- Whitespace class: Unicode separators, ASCII control whitespace, U+0085 and U+001C..U+001F.
trimmed AS (
  SELECT
    regexp_replace(transaction_id, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS transaction_id,
    regexp_replace(vendor_id, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS vendor_id,
    invoice_number,
    regexp_replace(txn_date, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS d,
    regexp_replace(amount, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS a,
    currency, gl_account, description, source_file, CAST(line_no AS BIGINT) AS line_no, CAST(exported_at AS TIMESTAMP) AS exported_at,
    amount AS raw_amount, txn_date AS raw_date, transaction_id AS raw_transaction_id, vendor_id AS raw_vendor_id
  FROM ap_postings
),
stripped AS (
  SELECT *,
    (starts_with(a, '(') AND ends_with(a, ')')) AS neg,
    regexp_replace(regexp_replace(a, '[£$,()]', '', 'g'), '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS b,
    regexp_extract(d, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$', ['y', 'm', 'dd', 'hh', 'mi', 'ss']) AS iso,
    regexp_extract(d, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', ['p', 'q', 'y']) AS sl,
    regexp_extract(d, '^([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4})$', ['dd', 'mon', 'y']) AS nm
  FROM trimmed
),
parsed AS (
  SELECT
    transaction_id, vendor_id, invoice_number,
    COALESCE(
      CASE WHEN iso.y <> '' THEN try_strptime(iso.y || '-' || iso.m || '-' || iso.dd || ' ' ||
        COALESCE(NULLIF(iso.hh, ''), '0') || ':' || COALESCE(NULLIF(iso.mi, ''), '0') || ':' || COALESCE(NULLIF(iso.ss, ''), '0'), '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN sl.y <> '' THEN try_strptime(sl.y || '-' || sl.q || '-' || sl.p, '%Y-%m-%d') END,
      CASE WHEN sl.y <> '' THEN try_strptime(sl.y || '-' || sl.p || '-' || sl.q, '%Y-%m-%d') END,
      CASE WHEN nm.y <> '' AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(nm.mon)) IS NOT NULL
        THEN try_strptime(nm.y || '-' || list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(nm.mon)) || '-' || nm.dd, '%Y-%m-%d') END
    ) AS txn_date,
    CASE WHEN a <> '' AND regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN (CASE WHEN neg THEN -1 ELSE 1 END) * TRY_CAST(b AS DECIMAL(18,2)) END AS amount_raw,
    currency, gl_account, description, source_file, line_no, exported_at,
    raw_amount, raw_date, raw_transaction_id, raw_vendor_id
  FROM stripped
),
clean AS (
  SELECT DISTINCT transaction_id, vendor_id, invoice_number, CAST(txn_date AS TIMESTAMP) AS txn_date,
    CAST(amount_raw AS DECIMAL(18,2)) AS amount, currency, gl_account, description, source_file, line_no, exported_at
  FROM parsed
),
v_ranked AS (
  SELECT
    regexp_replace(vendor_id, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS vendor_id,
    vendor_name, category, source_file, CAST(line_no AS BIGINT) AS line_no,
    row_number() OVER (
      PARTITION BY regexp_replace(vendor_id, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g')
      ORDER BY source_file, line_no) AS rn
  FROM vendor_master
),
v_collapsed AS (
  SELECT *, regexp_replace(regexp_replace(vendor_name, '[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+', ' ', 'g'),
    '^ +| +$', '', 'g') AS nm
  FROM v_ranked
),
v_named AS (
  SELECT *,
    CASE WHEN nm IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length(nm) + 1), lambda i:
      CASE WHEN regexp_matches(substr(nm, i, 1), '^\pL$') AND (i = 1 OR NOT regexp_matches(substr(nm, i - 1, 1), '^\pL$'))
        THEN upper(substr(nm, i, 1)) ELSE lower(substr(nm, i, 1)) END), '') END AS clean_name
  FROM v_collapsed
),
vendors_clean AS (
  SELECT vendor_id, clean_name AS vendor_name, category FROM v_named WHERE rn = 1
),
known AS (
  SELECT DISTINCT vendor_id FROM vendors_clean WHERE vendor_id IS NOT NULL
),
flags AS (
  SELECT c.*,
    (c.transaction_id IS NULL OR c.vendor_id IS NULL OR c.txn_date IS NULL OR c.amount IS NULL) AS f_missing,
    (c.transaction_id IS NOT NULL AND COUNT(*) OVER (PARTITION BY c.transaction_id) > 1) AS f_dup_id,
    (c.vendor_id IS NOT NULL AND c.vendor_id NOT IN (SELECT vendor_id FROM known)) AS f_orphan,
    (c.vendor_id IS NOT NULL AND c.amount IS NOT NULL AND
      COUNT(*) FILTER (WHERE c.vendor_id IS NOT NULL AND c.amount IS NOT NULL)
        OVER (PARTITION BY c.vendor_id, c.invoice_number, c.amount) > 1) AS f_dup_pay
  FROM clean c
),
control AS (
  SELECT gl_account, CAST(control_total AS DECIMAL(18,2)) AS control_total FROM control_totals
),
actual AS (
  SELECT gl_account, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS actual_total
  FROM clean WHERE gl_account IS NOT NULL GROUP BY gl_account
),
recon AS (
  SELECT COALESCE(a.gl_account, c.gl_account) AS gl_account,
    CAST(COALESCE(c.control_total, 0) AS DECIMAL(38,2)) AS control_total,
    CAST(COALESCE(a.actual_total, 0) AS DECIMAL(38,2)) AS actual_total,
    CAST(COALESCE(a.actual_total, 0) - COALESCE(c.control_total, 0) AS DECIMAL(38,2)) AS variance,
    abs(COALESCE(a.actual_total, 0) - COALESCE(c.control_total, 0)) <= 0.01 AS reconciled
  FROM actual a FULL OUTER JOIN control c ON a.gl_account = c.gl_account
),
digits AS (
  SELECT CAST(NULLIF(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) AS digit
  FROM clean WHERE amount IS NOT NULL
),
digit_counts AS (
  SELECT s.digit, COUNT(d.digit) AS observed_count
  FROM range(1, 10) s(digit) LEFT JOIN digits d ON d.digit = s.digit GROUP BY s.digit
),
benford_stats AS (
  SELECT SUM(c) AS n, SUM(power(c - t * p, 2) / (t * p)) AS chi, AVG(abs(c / t - p)) AS mad
  FROM (SELECT digit, observed_count AS c, SUM(observed_count) OVER () AS t, log10(1 + 1 / digit) AS p FROM digit_counts)
)
