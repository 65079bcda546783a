-- Exports with an abnormal fail rate, and the sensors that strayed furthest in them.
, e AS (SELECT export_id, count(*) AS units, avg(CAST(label = 1 AS DOUBLE)) AS q FROM silver_units WHERE label IN (-1, 1) GROUP BY 1),
p AS (SELECT avg(CAST(label = 1 AS DOUBLE)) AS p FROM silver_units WHERE label IN (-1, 1)),
x AS (SELECT e.* FROM e, p WHERE q > p + 3 * sqrt(p * (1 - p) / units)),
b AS (SELECT position, avg(value) AS m, stddev_samp(value) AS s FROM silver_long
      WHERE export_id NOT IN (SELECT export_id FROM x) GROUP BY position HAVING min(value) < max(value)),
h AS (SELECT export_id, position, (avg(value) - any_value(m)) / any_value(s) AS shift
      FROM silver_long JOIN x USING (export_id) JOIN b USING (position) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY CAST(format('{:.11e}', abs(shift)) AS DOUBLE) DESC, position) AS rank FROM h)
SELECT export_id, rank, 'sensor_' || position AS sensor, shift, units, 100 * q AS fail_pct FROM r JOIN x USING (export_id) WHERE rank <= 20
