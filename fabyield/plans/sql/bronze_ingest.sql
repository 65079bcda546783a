-- Matrix units of accepted exports with their parsed readings.
SELECT export_id, unit_pos, readings FROM sensors
