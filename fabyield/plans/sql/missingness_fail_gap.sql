-- Fail rates of units with a raw reading missing against units with it present.
, p AS (
  SELECT r.pos, r.value, l.label FROM raw_long r JOIN labels l USING (export_id, unit_pos)
  WHERE l.label IN (-1, 1)
)
SELECT 'c' || pos AS column,
       count(*) FILTER (WHERE value IS NULL) AS n_missing,
       count(*) FILTER (WHERE value IS NOT NULL) AS n_present,
       CAST(100 * count(*) FILTER (WHERE value IS NULL AND label = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE value IS NULL), 0) AS fail_pct_missing,
       CAST(100 * count(*) FILTER (WHERE value IS NOT NULL AND label = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE value IS NOT NULL), 0) AS fail_pct_present
FROM p GROUP BY pos
