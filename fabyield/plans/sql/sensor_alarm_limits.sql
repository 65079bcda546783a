-- For every kept sensor, the value at which the shares of failed and passed units up to it differ most.
, by_value AS (
  SELECT position, value, count(*) FILTER (WHERE label = -1) AS p, count(*) FILTER (WHERE label = 1) AS f
  FROM silver_long WHERE label IN (-1, 1) GROUP BY position, value
),
upto AS (
  SELECT position, value, sum(p) OVER w AS p, sum(f) OVER w AS f,
         sum(p) OVER (PARTITION BY position) AS np, sum(f) OVER (PARTITION BY position) AS nf
  FROM by_value WINDOW w AS (PARTITION BY position ORDER BY value)
),
best AS (
  SELECT *, abs(f * np - p * nf) AS gap,
         row_number() OVER (PARTITION BY position ORDER BY abs(f * np - p * nf) DESC, value) AS rn
  FROM upto
),
found AS (
  SELECT kept.k, b.*, CASE WHEN np > 0 AND nf > 0 THEN gap END AS g, f * np < p * nf AS high
  FROM kept LEFT JOIN best b ON b.position = kept.k AND b.rn = 1
)
SELECT 'sensor_' || k AS sensor, row_number() OVER (ORDER BY g DESC NULLS LAST, k) AS rank,
       CAST(g AS DOUBLE) / (np * nf) AS separation,
       CASE WHEN g > 0 THEN value END AS limit,
       CASE WHEN g > 0 THEN CASE WHEN high THEN 'high' ELSE 'low' END END AS side,
       CASE WHEN g > 0 THEN 100.0 * CAST(CASE WHEN high THEN nf - f ELSE f END AS DOUBLE) / nf END AS caught_pct,
       CASE WHEN g > 0 THEN 100.0 * CAST(CASE WHEN high THEN np - p ELSE p END AS DOUBLE) / np END AS false_alarm_pct
FROM found
