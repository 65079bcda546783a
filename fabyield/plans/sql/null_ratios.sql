-- Share of missing readings per raw matrix column.
SELECT 'c' || pos AS column, null_ratio FROM col_stats
