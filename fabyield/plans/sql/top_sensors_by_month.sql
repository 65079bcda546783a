-- Within each month, the 20 sensors whose pass and fail means differ most.
, g AS (
  SELECT strftime(ts, '%Y-%m') AS month, position,
         abs(
         CASE WHEN min(value) FILTER (WHERE label = -1) = max(value) FILTER (WHERE label = -1) THEN min(value) FILTER (WHERE label = -1) ELSE avg(value) FILTER (WHERE label = -1) END - 
         CASE WHEN min(value) FILTER (WHERE label = 1) = max(value) FILTER (WHERE label = 1) THEN min(value) FILTER (WHERE label = 1) ELSE avg(value) FILTER (WHERE label = 1) END) AS gap
  FROM silver_long WHERE ts IS NOT NULL AND label IN (-1, 1) GROUP BY 1, 2
), r AS (
  SELECT month, position, gap, row_number() OVER (PARTITION BY month ORDER BY CAST(format('{:.11e}', gap) AS DOUBLE) DESC NULLS LAST, position) AS rank FROM g
)
SELECT month, rank, 'sensor_' || position AS sensor, gap AS mean_difference FROM r WHERE rank <= 20
