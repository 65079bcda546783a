-- Columns whose missing share is strictly above each threshold.
SELECT CAST(t AS BIGINT) AS threshold_pct,
       CAST(count(*) FILTER (WHERE null_ratio > t / 100.0) AS BIGINT) AS n_dropped
FROM col_stats, (SELECT unnest([10, 20, 30, 40, 50]) AS t) GROUP BY t
