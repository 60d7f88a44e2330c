SELECT gl_account, CAST(control_total AS DECIMAL(18,2)) AS control_total FROM control_totals
