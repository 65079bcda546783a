-- Units tested per calendar day with passes, fails and distinct times.
SELECT CAST(ts AS DATE) AS day, count(*) AS units,
       count(*) FILTER (WHERE label = -1) AS passed, count(*) FILTER (WHERE label = 1) AS failed,
       count(DISTINCT ts) AS distinct_times
FROM l_checked WHERE ts IS NOT NULL GROUP BY 1
