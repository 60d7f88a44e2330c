-- uses: clean
SELECT CAST(s.dd AS INTEGER) AS dd,
  CAST(round_even(CAST(COALESCE(k.c, 0) AS DECIMAL(38,10)) / SUM(COALESCE(k.c, 0)) OVER (), 5) AS DOUBLE) AS observed_freq,
  round(log10(1 + 1 / s.dd), 5) AS expected_freq, CAST(COALESCE(k.c, 0) AS BIGINT) AS observed_count
FROM range(10, 100) s(dd) LEFT JOIN (
  SELECT CAST(substr(CAST(CAST(floor(abs(amount)) AS DECIMAL(38,0)) AS VARCHAR), 1, 2) AS INTEGER) AS dd, COUNT(*) AS c
  FROM clean WHERE amount IS NOT NULL AND abs(amount) >= 10 GROUP BY 1) k ON k.dd = s.dd
