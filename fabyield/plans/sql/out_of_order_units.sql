-- Re-tested units stamped earlier than a unit before them in the same label file.
, t AS (
  SELECT export_id, unit_pos, ts,
         max(ts) OVER (PARTITION BY export_id ORDER BY unit_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
  FROM l_checked
)
SELECT export_id, unit_pos, CAST(ts AS TIMESTAMP) AS timestamp, date_diff('minute', ts, prev) AS behind_minutes
FROM t WHERE ts < prev
