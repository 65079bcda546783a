-- Units present on only one side of an export's positional pairing.
, m AS (SELECT export_id, unit_pos FROM m_units WHERE export_id NOT IN (SELECT export_id FROM rejected)),
l AS (SELECT export_id, unit_pos FROM l_units WHERE export_id NOT IN (SELECT export_id FROM rejected))
SELECT coalesce(m.export_id, l.export_id) AS export_id, coalesce(m.unit_pos, l.unit_pos) AS unit_pos,
       CASE WHEN l.export_id IS NULL THEN 'matrix_only' ELSE 'labels_only' END AS side
FROM m FULL OUTER JOIN l ON m.export_id = l.export_id AND m.unit_pos = l.unit_pos
WHERE m.export_id IS NULL OR l.export_id IS NULL
