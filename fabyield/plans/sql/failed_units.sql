-- Failed silver rows with time, site and whether they have sensors.
SELECT u.export_id, u.unit_pos, u.ts AS timestamp, c.site, u.has_sensors
FROM silver_units u LEFT JOIN cur c ON c.export_id = u.export_id AND c.kind = 'labels'
WHERE u.label = 1
