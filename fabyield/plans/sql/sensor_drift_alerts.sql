-- Months in which a kept sensor's mean leaves its control limits.
, o AS (SELECT position, avg(value) AS center, stddev_samp(value) AS std FROM silver_long GROUP BY position HAVING min(value) < max(value)),
m AS (SELECT position, strftime(ts, '%Y-%m') AS month, count(*) AS units, avg(value) AS mean
      FROM silver_long WHERE ts IS NOT NULL GROUP BY 1, 2),
l AS (SELECT *, center - 3 * std / sqrt(units) AS lower, center + 3 * std / sqrt(units) AS upper FROM m JOIN o USING (position))
SELECT 'sensor_' || position AS sensor, month, units, mean, lower, upper, (mean - center) / (std / sqrt(units)) AS deviations
FROM l WHERE mean < lower OR mean > upper
