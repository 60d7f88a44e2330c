-- uses: clean
SELECT CAST(n AS BIGINT) AS n, round_even(chi, 2) AS chi_square, round_even(mad, 5) AS mad,
  CASE WHEN mad < 0.006 THEN 'close' WHEN mad < 0.012 THEN 'acceptable' WHEN mad < 0.015 THEN 'marginal' ELSE 'nonconformity' END AS conformity
FROM (
  SELECT SUM(c) AS n,
    SUM(power(c - t * log10(1 + 1 / digit), 2) / (t * log10(1 + 1 / digit))) AS chi,
    AVG(abs(c / t - log10(1 + 1 / digit))) AS mad
  FROM (SELECT digit, observed_count AS c, SUM(observed_count) OVER () AS t FROM digit_counts)
)
