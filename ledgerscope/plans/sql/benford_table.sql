-- uses: clean
SELECT CAST(digit AS INTEGER) AS digit,
  CAST(round_even(CAST(observed_count AS DECIMAL(38,10)) / SUM(observed_count) OVER (), 4) AS DOUBLE) AS observed_freq,
  round(log10(1 + 1 / digit), 4) AS expected_freq,
  CAST(observed_count AS BIGINT) AS observed_count
FROM digit_counts
