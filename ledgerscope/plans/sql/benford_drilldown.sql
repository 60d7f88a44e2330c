-- uses: clean
SELECT c.*, CAST(NULLIF(regexp_extract(CAST(abs(c.amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) AS digit
FROM clean c
WHERE CAST(NULLIF(regexp_extract(CAST(abs(c.amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) = (
  SELECT digit FROM (SELECT digit, observed_count / SUM(observed_count) OVER () - log10(1 + 1 / digit) AS excess FROM digit_counts)
  WHERE excess > 0 ORDER BY excess DESC, digit LIMIT 1)
