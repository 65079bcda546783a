-- Validation of each export's current file pair.
, fl AS (
  SELECT c.export_id, c.kind, c.file_id, c.declared_lines, count(*) AS n_rows,
         count(DISTINCT l.line_no) AS distinct_lines,
         count(DISTINCT l.line_no) FILTER (WHERE regexp_matches(l.line, '[^ \t\r]')) AS units
  FROM cur c JOIN (
    SELECT file_id, line_no, line FROM matrix_lines UNION ALL SELECT file_id, line_no, line FROM label_lines
  ) l ON l.file_id = c.file_id
  GROUP BY c.export_id, c.kind, c.file_id, c.declared_lines
), agg AS (
  SELECT export_id,
         sum(units) FILTER (WHERE kind = 'matrix') AS mu, sum(units) FILTER (WHERE kind = 'labels') AS lu,
         sum(distinct_lines - units) AS bl, sum(n_rows - distinct_lines) AS rr,
         bool_or(declared_lines <> units) AS dm
  FROM fl GROUP BY export_id
), nk AS (SELECT export_id, count(DISTINCT kind) AS kinds FROM cur GROUP BY export_id),
sh AS (
  SELECT t.export_id, count(*) FILTER (WHERE t.n_tokens < w.width) AS short_lines
  FROM m_tok t JOIN widths w USING (export_id) GROUP BY t.export_id
), ex AS (SELECT DISTINCT export_id FROM export_files)
SELECT ex.export_id,
       CAST(coalesce(mu, 0) AS BIGINT) AS matrix_units, CAST(coalesce(lu, 0) AS BIGINT) AS label_units,
       CAST(coalesce(bl, 0) AS BIGINT) AS blank_lines, CAST(coalesce(short_lines, 0) AS BIGINT) AS short_lines,
       CAST(coalesce(rr, 0) AS BIGINT) AS repeated_rows, dm AS declared_mismatch,
       (ex.export_id NOT IN (SELECT export_id FROM rejected) AND coalesce(kinds, 0) = 2) AS accepted
FROM ex LEFT JOIN agg USING (export_id) LEFT JOIN sh USING (export_id) LEFT JOIN nk USING (export_id)
