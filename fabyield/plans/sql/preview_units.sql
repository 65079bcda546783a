-- The first five units of every accepted export.
SELECT export_id, unit_pos, readings FROM sensors WHERE unit_pos < 5
