-- Raw columns whose readings take at most one value.
SELECT 'c' || pos AS column, min(value) + 0.0 AS value, count(value) AS n_values
FROM raw_long GROUP BY pos HAVING max(value) IS NULL OR min(value) = max(value)
