-- Kept sensors ranked by the one-way analysis-of-variance F statistic.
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
  SELECT position,
         CASE WHEN np >= 1 AND nf >= 1 AND n >= 3 AND lo < hi
                   AND (np - 1) * coalesce(vp, 0) + (nf - 1) * coalesce(vf, 0) <> 0
              THEN (np * (mp - m) ^ 2 + nf * (mf - m) ^ 2)
                   / (((np - 1) * coalesce(vp, 0) + (nf - 1) * coalesce(vf, 0)) / (n - 2)) END AS f
  FROM st
)
SELECT 'sensor_' || position AS sensor, f,
       row_number() OVER (ORDER BY CAST(format('{:.11e}', f) AS DOUBLE) DESC NULLS LAST, position) AS rank FROM sc
