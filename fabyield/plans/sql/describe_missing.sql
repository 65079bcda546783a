-- Distribution of the per-column missing counts.
SELECT count(*) AS count, avg(n_missing) AS mean, stddev_samp(n_missing) AS std,
       CAST(min(n_missing) AS DOUBLE) AS min,
       CAST(quantile_cont(n_missing, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(n_missing, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(n_missing, 0.75) AS DOUBLE) AS p75,
       CAST(max(n_missing) AS DOUBLE) AS max
FROM col_stats
