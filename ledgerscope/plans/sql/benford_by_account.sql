-- uses: clean
SELECT gl_account, CAST(n AS BIGINT) AS n, round_even(chi, 2) AS chi_square, round_even(mad, 5) AS mad,
  CASE WHEN mad < 0.006 THEN 'close' WHEN mad < 0.012 THEN 'acceptable' WHEN mad < 0.015 THEN 'marginal' ELSE 'nonconformity' END AS conformity
FROM (
  SELECT gl_account, MAX(t) AS n, SUM(power(c - t * p, 2) / (t * p)) AS chi, AVG(abs(c / t - p)) AS mad
  FROM (
    SELECT g.gl_account, s.digit, log10(1 + 1 / s.digit) AS p, COALESCE(k.c, 0) AS c, g.t
    FROM (SELECT gl_account, COUNT(*) AS t FROM (SELECT gl_account, CAST(NULLIF(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) AS digit FROM clean WHERE amount IS NOT NULL AND gl_account IS NOT NULL) WHERE digit IS NOT NULL GROUP BY gl_account) g
    CROSS JOIN range(1, 10) s(digit)
    LEFT JOIN (SELECT gl_account, digit, COUNT(*) AS c FROM (SELECT gl_account, CAST(NULLIF(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) AS digit FROM clean WHERE amount IS NOT NULL AND gl_account IS NOT NULL) GROUP BY 1, 2) k
      ON k.gl_account = g.gl_account AND k.digit = s.digit
  ) GROUP BY gl_account
)
