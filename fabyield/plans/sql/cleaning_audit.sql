-- Columns and missing cells before and after cleaning.
SELECT CAST((SELECT n_ref FROM ref) AS BIGINT) AS cols_before,
       (SELECT count(*) FROM kept) AS cols_after,
       CAST(coalesce((SELECT sum(n_missing) FROM col_stats JOIN kept USING (pos)), 0) AS BIGINT) AS nulls_before,
       (SELECT count(*) FROM s_long WHERE value IS NULL) AS nulls_after
