-- Every current label unit with its parsed time and month.
SELECT export_id, unit_pos, CAST(ts AS TIMESTAMP) AS timestamp, strftime(ts, '%Y-%m') AS month FROM l_checked
