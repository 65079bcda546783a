-- One-row production summary over silver rows.
SELECT count(*) AS total_units,
       count(*) FILTER (WHERE label = -1) AS total_pass,
       count(*) FILTER (WHERE label = 1) AS total_fail,
       CAST(100 * count(*) FILTER (WHERE label = -1) AS DOUBLE) / nullif(count(*), 0) AS yield_rate_pct,
       min(ts) AS date_start, max(ts) AS date_end,
       (SELECT count(*) FROM kept) AS n_sensors
FROM silver_units
