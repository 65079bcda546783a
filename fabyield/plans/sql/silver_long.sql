-- One row per silver row with sensors and per kept sensor.
SELECT export_id, unit_pos, 'sensor_' || position AS sensor, CAST(position AS BIGINT) AS position,
       value, label, ts AS timestamp
FROM silver_long
