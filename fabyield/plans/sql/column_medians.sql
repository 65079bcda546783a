-- Exact median of every kept column.
SELECT 'sensor_' || k AS sensor, 'c' || pos AS column, median FROM kept LEFT JOIN medians USING (pos)
