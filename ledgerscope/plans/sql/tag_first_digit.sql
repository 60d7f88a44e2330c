-- uses: clean
SELECT *, CAST(NULLIF(regexp_extract(CAST(abs(amount) AS VARCHAR), '[1-9]', 0), '') AS INTEGER) AS first_digit FROM clean
