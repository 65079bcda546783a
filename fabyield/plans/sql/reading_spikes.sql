-- Single readings far outside their column's usual range.
, c AS (SELECT pos, median(value) AS med FROM raw_long GROUP BY pos),
d AS (SELECT pos, any_value(med) AS med, median(abs(value - med)) AS mad FROM raw_long JOIN c USING (pos) GROUP BY pos)
SELECT export_id, unit_pos, 'c' || pos AS "column", value AS reading, 0.6745 * (value - med) / mad AS score
FROM raw_long JOIN d USING (pos) WHERE mad > 0 AND abs(0.6745 * (value - med) / mad) > 3.5
