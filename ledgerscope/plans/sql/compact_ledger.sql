-- uses: clean
SELECT * FROM clean c
WHERE exported_at = (SELECT MAX(exported_at) FROM clean c2 WHERE c2.source_file = c.source_file AND c2.line_no = c.line_no)
