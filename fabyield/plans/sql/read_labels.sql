-- Every delivered label file read into numbered units with label and raw time text.
, ru AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS unit_pos, line
  FROM l_lines WHERE regexp_matches(line, '[^ \t\r]')
)
SELECT file_id, unit_pos, CAST(regexp_extract(line, '^[ \t\r]*([^ \t\r]+)', 1) AS BIGINT) AS label,
       regexp_replace(trim(regexp_extract(line, '^[ \t\r]*[^ \t\r]+(.*)$', 1), ' ' || chr(9) || chr(13)), '^"(.*)"$', '\1') AS time_text
FROM ru
