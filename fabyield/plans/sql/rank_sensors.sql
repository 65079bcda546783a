-- Kept sensors ranked by the absolute gap of their class means.
, cm AS (
  SELECT position, abs(
         CASE WHEN min(value) FILTER (WHERE label = -1) = max(value) FILTER (WHERE label = -1) THEN min(value) FILTER (WHERE label = -1) ELSE avg(value) FILTER (WHERE label = -1) END - 
         CASE WHEN min(value) FILTER (WHERE label = 1) = max(value) FILTER (WHERE label = 1) THEN min(value) FILTER (WHERE label = 1) ELSE avg(value) FILTER (WHERE label = 1) END) AS gap
  FROM silver_long GROUP BY position
)
SELECT 'sensor_' || position AS sensor,
       row_number() OVER (ORDER BY CAST(format('{:.11e}', gap) AS DOUBLE) DESC NULLS LAST, position) AS rank, gap AS mean_difference
FROM cm
