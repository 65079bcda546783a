-- Percentage of dated silver rows that passed, per calendar month.
SELECT strftime(ts, '%Y-%m') AS month,
       CAST(100 * count(*) FILTER (WHERE label = -1) AS DOUBLE) / count(*) AS yield_rate_pct
FROM silver_units WHERE ts IS NOT NULL GROUP BY 1
