-- Mean of every kept sensor among passed and among failed rows.
SELECT 'sensor_' || position AS sensor, CAST(position AS BIGINT) AS position,
       count(*) FILTER (WHERE label = -1) AS n_pass, count(*) FILTER (WHERE label = 1) AS n_fail,
       
         CASE WHEN min(value) FILTER (WHERE label = -1) = max(value) FILTER (WHERE label = -1) THEN min(value) FILTER (WHERE label = -1) ELSE avg(value) FILTER (WHERE label = -1) END AS mean_pass, 
         CASE WHEN min(value) FILTER (WHERE label = 1) = max(value) FILTER (WHERE label = 1) THEN min(value) FILTER (WHERE label = 1) ELSE avg(value) FILTER (WHERE label = 1) END AS mean_fail
FROM silver_long GROUP BY position
