-- Silver rows: filled sensors in position order, label and parsed time.
, arr AS (SELECT export_id, unit_pos, list(value ORDER BY position) AS sensors FROM s_long GROUP BY 1, 2)
SELECT u.export_id, u.unit_pos, a.sensors, u.label, u.ts AS timestamp
FROM silver_units u LEFT JOIN arr a USING (export_id, unit_pos)
