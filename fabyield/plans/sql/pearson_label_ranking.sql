-- Kept sensors ranked by the absolute Pearson correlation of reading and label.
, st AS (
  SELECT position,
         count(*) FILTER (WHERE label = -1) AS np, count(*) FILTER (WHERE label = 1) AS nf,
         avg(value) FILTER (WHERE label = -1) AS mp, avg(value) FILTER (WHERE label = 1) AS mf,
         var_samp(value) FILTER (WHERE label = -1) AS vp, var_samp(value) FILTER (WHERE label = 1) AS vf,
         count(*) AS n, avg(value) AS m, var_samp(value) AS v, min(value) AS lo, max(value) AS hi,
         covar_samp(value, CAST(label AS DOUBLE)) AS cov, stddev_samp(CAST(label AS DOUBLE)) AS sl
  FROM silver_long WHERE label IN (-1, 1) GROUP BY position
)
, sc AS (
  SELECT position, CASE WHEN lo < hi AND sl > 0 AND sqrt(v) * sl <> 0 THEN cov / (sqrt(v) * sl) END AS r FROM st
)
SELECT 'sensor_' || position AS sensor, r,
       row_number() OVER (ORDER BY CAST(format('{:.11e}', abs(r)) AS DOUBLE) DESC NULLS LAST, position) AS rank FROM sc
