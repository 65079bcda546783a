-- File positions landed more than once.
SELECT 'matrix' AS kind, file_id, line_no, count(*) AS copies FROM matrix_lines GROUP BY file_id, line_no HAVING count(*) > 1
UNION ALL
SELECT 'labels' AS kind, file_id, line_no, count(*) AS copies FROM label_lines GROUP BY file_id, line_no HAVING count(*) > 1
