-- Every unit's non-constant kept sensors standardized with the sensor's mean and spread.
, mo AS (SELECT position, avg(value) AS m, stddev_samp(value) AS s
       FROM silver_long GROUP BY position HAVING min(value) < max(value)),
z AS (
  SELECT l.export_id, l.unit_pos, list((l.value - mo.m) / mo.s ORDER BY l.position) AS z
  FROM silver_long l JOIN mo USING (position) WHERE mo.s > 0 GROUP BY 1, 2
)
SELECT u.export_id, u.unit_pos, z.z, u.label, u.ts AS timestamp
FROM silver_units u JOIN z USING (export_id, unit_pos)
