-- Registry against landed lines: declared and actual unit lines, missing and unregistered files.
, st AS (
  SELECT file_id, 'matrix' AS kind,
         count(DISTINCT line_no) FILTER (WHERE regexp_matches(line, '[^ \t\r]')) AS units
  FROM matrix_lines GROUP BY file_id
  UNION ALL
  SELECT file_id, 'labels' AS kind,
         count(DISTINCT line_no) FILTER (WHERE regexp_matches(line, '[^ \t\r]')) AS units
  FROM label_lines GROUP BY file_id
)
SELECT f.file_id, f.declared_lines, CAST(coalesce(st.units, 0) AS BIGINT) AS actual_units,
       CASE WHEN st.file_id IS NULL THEN 'no_lines'
            WHEN f.declared_lines IS NULL THEN 'undeclared'
            WHEN f.declared_lines = st.units THEN 'match' ELSE 'mismatch' END AS status
FROM export_files f LEFT JOIN st ON st.file_id = f.file_id AND st.kind = f.kind
UNION ALL
SELECT file_id, CAST(NULL AS INTEGER), CAST(sum(units) AS BIGINT), 'unregistered'
FROM st WHERE file_id NOT IN (SELECT file_id FROM export_files) GROUP BY file_id
