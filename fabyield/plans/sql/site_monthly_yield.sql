-- Monthly yield per sending site of the current labels file.
SELECT c.site, strftime(u.ts, '%Y-%m') AS month, count(*) AS units,
       CAST(100 * count(*) FILTER (WHERE u.label = -1) AS DOUBLE) / count(*) AS yield_rate_pct
FROM silver_units u LEFT JOIN cur c ON c.export_id = u.export_id AND c.kind = 'labels'
WHERE u.ts IS NOT NULL GROUP BY 1, 2
