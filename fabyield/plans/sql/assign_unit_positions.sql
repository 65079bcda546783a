-- Position of every distinct line among its file's non-blank lines.
, al AS (
  SELECT DISTINCT 'matrix' AS kind, file_id, line_no, line FROM matrix_lines
  UNION ALL
  SELECT DISTINCT 'labels' AS kind, file_id, line_no, line FROM label_lines
), flagged AS (SELECT *, regexp_matches(line, '[^ \t\r]') AS is_unit FROM al)
SELECT kind, file_id, line_no,
       CASE WHEN is_unit THEN row_number() OVER (PARTITION BY kind, file_id, is_unit ORDER BY line_no) - 1 END AS unit_pos
FROM flagged
