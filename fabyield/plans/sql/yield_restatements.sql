-- Each month's yield when its report was closed, and today.
, a AS (
  SELECT l.file_id, f.export_id, f.received_at, CAST(regexp_extract(l.line, '^[ \t\r]*([^ \t\r]+)', 1) AS BIGINT) AS label,
         date_trunc('month', strptime(regexp_extract(l.line, '"(.*)"', 1), '%d/%m/%Y %H:%M:%S')) AS start
  FROM l_lines l JOIN export_files f ON f.file_id = l.file_id AND f.kind = 'labels' WHERE regexp_matches(l.line, '[^ \t\r]')
), m AS (SELECT DISTINCT start, start + INTERVAL 1 MONTH + INTERVAL 7 DAY AS closing FROM a),
k AS (
  SELECT start, file_id, row_number() OVER (PARTITION BY start, export_id ORDER BY received_at DESC, file_id DESC) AS n
  FROM m JOIN export_files ON kind = 'labels' AND received_at <= closing
), s AS (
  SELECT a.start, count(*) FILTER (WHERE k.n = 1) AS u1, count(*) FILTER (WHERE c.file_id IS NOT NULL) AS u2,
         count(*) FILTER (WHERE k.n = 1 AND label = -1) AS p1, count(*) FILTER (WHERE c.file_id IS NOT NULL AND label = -1) AS p2
  FROM a LEFT JOIN k ON k.start = a.start AND k.file_id = a.file_id LEFT JOIN cur c ON c.file_id = a.file_id GROUP BY a.start
)
SELECT strftime(start, '%Y-%m') AS month, u1 AS units_at_close, u2 AS units_now, 100.0 * p1 / nullif(u1, 0) AS yield_at_close,
       100.0 * p2 / nullif(u2, 0) AS yield_now, u1 <> u2 OR p1 <> p2 AS restated
FROM s WHERE u1 + u2 > 0
