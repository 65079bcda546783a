-- Missing readings per unit, and whether its line was short.
SELECT export_id, unit_pos, CAST(len(list_filter(readings, lambda v: v IS NULL)) AS BIGINT) AS n_missing,
       n_tokens < (SELECT n_ref FROM ref) AS short
FROM sensors
