-- Mean of every kept sensor by calendar month.
SELECT 'sensor_' || position AS sensor, strftime(ts, '%Y-%m') AS month, count(*) AS units, avg(value) AS mean
FROM silver_long WHERE ts IS NOT NULL GROUP BY position, 2
