-- Shared definitions of the reference SQL (DuckDB): the landing rules of bronze
-- and silver written as plain SQL over export_files, matrix_lines, label_lines.
WITH
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, row_number() OVER (PARTITION BY export_id, kind ORDER BY received_at DESC, file_id DESC) AS rn
    FROM export_files f) WHERE rn = 1
),
m_lines AS (SELECT DISTINCT file_id, line_no, line FROM matrix_lines),
l_lines AS (SELECT DISTINCT file_id, line_no, line FROM label_lines),
m_units AS (
  SELECT c.export_id, l.file_id, l.line_no, l.line,
         row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS unit_pos,
         regexp_extract_all(l.line, '[^ \t\r]+') AS toks
  FROM m_lines l JOIN cur c ON c.file_id = l.file_id AND c.kind = 'matrix'
  WHERE regexp_matches(l.line, '[^ \t\r]')
),
m_tok AS (
  SELECT *, len(toks) AS n_tokens,
         len(list_filter(toks, lambda t: NOT (
             regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             OR t IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None')))) > 0 AS bad
  FROM m_units
),
l_units AS (
  SELECT c.export_id, l.file_id, l.line_no, l.line,
         row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) - 1 AS unit_pos,
         regexp_extract(l.line, '^[ \t\r]*([^ \t\r]+)', 1) AS first_tok,
         trim(regexp_extract(l.line, '^[ \t\r]*[^ \t\r]+(.*)$', 1), ' ' || chr(9) || chr(13)) AS rest
  FROM l_lines l JOIN cur c ON c.file_id = l.file_id AND c.kind = 'labels'
  WHERE regexp_matches(l.line, '[^ \t\r]')
),
l_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(first_tok, '[+-]?[0-9]+') THEN CAST(first_tok AS BIGINT) END AS label,
         regexp_replace(rest, '^"(.*)"$', '\1') AS time_text,
         try_strptime(regexp_replace(rest, '^"(.*)"$', '\1'), '%d/%m/%Y %H:%M:%S') AS ts
  FROM l_units
),
l_checked AS (
  SELECT *, (label IS NULL
             OR NOT regexp_full_match(rest, '"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"')
             OR ts IS NULL) AS bad
  FROM l_parsed
),
widths AS (
  SELECT export_id,
         max(CASE WHEN unit_pos = 0 THEN n_tokens END) AS width,
         max(n_tokens) AS max_tokens,
         count(*) FILTER (WHERE bad) AS bad_lines,
         count(*) AS units
  FROM m_tok GROUP BY export_id
),
ref AS (SELECT width AS n_ref FROM widths WHERE width IS NOT NULL ORDER BY export_id LIMIT 1),
rejected AS (
  SELECT export_id FROM widths
  WHERE max_tokens > width OR bad_lines > 0 OR width IS DISTINCT FROM (SELECT n_ref FROM ref)
),
sensors AS (
  SELECT t.export_id, t.file_id, t.unit_pos, t.n_tokens,
         list_transform(range((SELECT n_ref FROM ref)), lambda j:
           CASE WHEN toks[j + 1] IS NULL OR toks[j + 1] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None')
                THEN NULL ELSE CAST(toks[j + 1] AS DOUBLE) END) AS readings
  FROM m_tok t WHERE t.export_id NOT IN (SELECT export_id FROM rejected)
),
labels AS (
  SELECT export_id, file_id, unit_pos, label, time_text, ts
  FROM l_checked WHERE export_id NOT IN (SELECT export_id FROM rejected)
),
raw_long AS (
  SELECT export_id, unit_pos, generate_subscripts(readings, 1) - 1 AS pos, unnest(readings) AS value
  FROM sensors
),
col_stats AS (
  SELECT pos, count(*) FILTER (WHERE value IS NULL) AS n_missing, count(*) AS n_units,
         CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS null_ratio
  FROM raw_long GROUP BY pos
),
kept AS (
  SELECT pos, row_number() OVER (ORDER BY pos) - 1 AS k, null_ratio FROM col_stats WHERE null_ratio < 0.2
),
medians AS (
  SELECT r.pos, median(r.value) AS median FROM raw_long r JOIN kept USING (pos) GROUP BY r.pos
),
s_long AS (
  SELECT r.export_id, r.unit_pos, kept.k AS position, coalesce(r.value, medians.median) AS value
  FROM raw_long r JOIN kept USING (pos) LEFT JOIN medians USING (pos)
),
silver_units AS (
  SELECT coalesce(s.export_id, l.export_id) AS export_id, coalesce(s.unit_pos, l.unit_pos) AS unit_pos,
         s.export_id IS NOT NULL AS has_sensors, l.label, CAST(l.ts AS TIMESTAMP) AS ts
  FROM sensors s FULL OUTER JOIN labels l ON s.export_id = l.export_id AND s.unit_pos = l.unit_pos
),
silver_long AS (
  SELECT s.export_id, s.unit_pos, s.position, s.value, u.label, u.ts
  FROM s_long s JOIN silver_units u USING (export_id, unit_pos)
)
