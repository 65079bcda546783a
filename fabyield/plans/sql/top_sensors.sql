-- The 20 sensors whose class means differ most.
, cm AS (
  SELECT position, abs(
         CASE WHEN min(value) FILTER (WHERE label = -1) = max(value) FILTER (WHERE label = -1) THEN min(value) FILTER (WHERE label = -1) ELSE avg(value) FILTER (WHERE label = -1) END - 
         CASE WHEN min(value) FILTER (WHERE label = 1) = max(value) FILTER (WHERE label = 1) THEN min(value) FILTER (WHERE label = 1) ELSE avg(value) FILTER (WHERE label = 1) END) AS gap
  FROM silver_long GROUP BY position
), ranked AS (
  SELECT position, gap, row_number() OVER (ORDER BY CAST(format('{:.11e}', gap) AS DOUBLE) DESC NULLS LAST, position) AS rank FROM cm
)
SELECT 'sensor_' || position AS sensor, gap AS mean_difference FROM ranked WHERE rank <= 20
