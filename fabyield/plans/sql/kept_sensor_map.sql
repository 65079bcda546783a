-- Raw columns that survive the sparse-column drop, with their dense sensor names.
SELECT 'c' || pos AS column, 'sensor_' || k AS sensor, CAST(k AS BIGINT) AS position, null_ratio FROM kept
