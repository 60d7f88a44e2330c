-- uses: clean
SELECT gl_account, account_total,
  CAST(SUM(account_total) OVER (ORDER BY gl_account ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM (SELECT gl_account, CAST(SUM(amount) AS DECIMAL(38,2)) AS account_total FROM clean WHERE amount IS NOT NULL GROUP BY gl_account)
