-- Each export's longest unbroken run of failed units.
, f AS (SELECT export_id, unit_pos, unit_pos - row_number() OVER (PARTITION BY export_id ORDER BY unit_pos) AS run
        FROM l_checked WHERE label = 1 AND NOT bad),
r AS (SELECT export_id, count(*) AS n, min(unit_pos) AS first FROM f GROUP BY export_id, run),
t AS (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY n DESC, first) AS k FROM r)
SELECT u.export_id, u.units, coalesce(t.n, 0) AS longest_run, t.first AS first_unit_pos
FROM (SELECT export_id, count(*) AS units FROM l_checked WHERE NOT bad GROUP BY 1) u
LEFT JOIN t ON t.export_id = u.export_id AND t.k = 1
