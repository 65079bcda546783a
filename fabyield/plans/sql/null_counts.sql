-- Missing readings per raw matrix column.
SELECT 'c' || pos AS column, n_missing FROM col_stats
