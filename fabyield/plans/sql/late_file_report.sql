-- Current files that landed more than seven days after the last unit they describe.
, last AS (SELECT export_id, max(ts) AS last_unit_time FROM l_checked GROUP BY export_id)
SELECT c.file_id, c.export_id, c.kind, CAST(last.last_unit_time AS TIMESTAMP) AS last_unit_time,
       date_diff('microsecond', last.last_unit_time, c.received_at) / 3.6e9 AS lag_hours
FROM cur c JOIN last USING (export_id)
WHERE last.last_unit_time IS NOT NULL AND c.received_at > last.last_unit_time + INTERVAL 7 DAY
