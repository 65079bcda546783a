-- Per-column missing counts and ratios of the raw matrix.
SELECT 'c' || pos AS column, n_missing, null_ratio FROM col_stats
