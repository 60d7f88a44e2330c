-- uses: clean
SELECT gl_account, actual_total AS control_total FROM actual
