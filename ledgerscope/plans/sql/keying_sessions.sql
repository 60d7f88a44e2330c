WITH keyed AS (
  SELECT raised_at, upper(regexp_replace(raised_by, '^[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+|[\pZ\t\n\v\f\r\x{85}\x{1c}-\x{1f}]+$', '', 'g')) AS user_code
  FROM posting_entries
),
marked AS (
  SELECT *, COALESCE(raised_at > lag(raised_at) OVER (PARTITION BY user_code ORDER BY raised_at) + INTERVAL 30 MINUTE, true) AS opens
  FROM keyed WHERE user_code <> ''
),
numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_code ORDER BY raised_at ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_code, min(raised_at) AS started_at, max(raised_at) AS ended_at, count(*) AS entries
FROM numbered GROUP BY user_code, session HAVING count(*) >= 3
