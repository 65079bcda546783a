-- What each redelivery changed against the delivery just before it.
, ord AS (
  SELECT *, row_number() OVER (PARTITION BY export_id, kind ORDER BY received_at, file_id) AS d,
         count(*) OVER (PARTITION BY export_id, kind) AS n
  FROM export_files
), pr AS (
  SELECT export_id, kind, max(file_id) FILTER (WHERE d = n - 1) AS prev_id, max(file_id) FILTER (WHERE d = n) AS cur_id
  FROM ord WHERE n > 1 GROUP BY export_id, kind
), al AS (
  SELECT DISTINCT file_id, line_no, line FROM matrix_lines
  UNION SELECT DISTINCT file_id, line_no, line FROM label_lines
), u AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS unit_pos,
         regexp_replace(regexp_replace(line, '\r+$', ''), '[ \t\r]+', ' ', 'g') AS norm
  FROM al WHERE regexp_matches(line, '[^ \t\r]')
), pu AS (
  SELECT pr.export_id, pr.kind, 'b' AS side, u.unit_pos, u.norm FROM pr JOIN u ON u.file_id = pr.prev_id
  UNION ALL
  SELECT pr.export_id, pr.kind, 'a' AS side, u.unit_pos, u.norm FROM pr JOIN u ON u.file_id = pr.cur_id
), per AS (
  SELECT export_id, kind, unit_pos,
         max(norm) FILTER (WHERE side = 'b') AS nb, max(norm) FILTER (WHERE side = 'a') AS na,
         count(*) FILTER (WHERE side = 'b') AS hb, count(*) FILTER (WHERE side = 'a') AS ha
  FROM pu GROUP BY export_id, kind, unit_pos
)
SELECT pr.export_id, pr.kind, pr.prev_id AS previous_file_id, pr.cur_id AS current_file_id,
       CAST(coalesce(sum(hb), 0) AS BIGINT) AS units_before, CAST(coalesce(sum(ha), 0) AS BIGINT) AS units_after,
       CAST(count(*) FILTER (WHERE hb = 0 OR ha = 0 OR nb <> na) AS BIGINT) AS units_changed
FROM pr LEFT JOIN per USING (export_id, kind)
GROUP BY pr.export_id, pr.kind, pr.prev_id, pr.cur_id
