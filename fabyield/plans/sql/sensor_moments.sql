-- Count, mean, spread and range of every kept sensor over silver rows with sensors.
SELECT 'sensor_' || position AS sensor, count(*) AS n, 
       CASE WHEN min(value) = max(value) THEN min(value) ELSE avg(value) END AS mean,
       CASE WHEN count(*) > 1 AND min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS std,
       min(value) AS min, max(value) AS max
FROM silver_long GROUP BY position
