-- Yield and fail count of every export.
SELECT export_id, count(*) AS units, count(*) FILTER (WHERE label = 1) AS failed,
       CAST(100 * count(*) FILTER (WHERE label = -1) AS DOUBLE) / count(*) AS yield_rate_pct,
       min(ts) AS first_time, max(ts) AS last_time
FROM silver_units GROUP BY export_id
