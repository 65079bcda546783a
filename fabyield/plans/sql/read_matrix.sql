-- Every delivered matrix file read into numbered units at its own width.
, ru AS (
  SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS unit_pos,
         regexp_extract_all(line, '[^ \t\r]+') AS toks
  FROM m_lines WHERE regexp_matches(line, '[^ \t\r]')
), fw AS (SELECT file_id, len(toks) AS w FROM ru WHERE unit_pos = 0)
SELECT ru.file_id, ru.unit_pos,
       list_transform(range(fw.w), lambda j:
         CASE WHEN toks[j + 1] IS NULL OR toks[j + 1] IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') THEN NULL ELSE CAST(toks[j + 1] AS DOUBLE) END) AS readings
FROM ru JOIN fw USING (file_id)
