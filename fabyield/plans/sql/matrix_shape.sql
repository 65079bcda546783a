-- Units, width and missing cells of the accepted raw matrix.
SELECT (SELECT count(*) FROM sensors) AS n_units,
       CASE WHEN (SELECT count(*) FROM sensors) > 0 THEN CAST((SELECT n_ref FROM ref) AS BIGINT) END AS n_columns,
       (SELECT count(*) FROM raw_long WHERE value IS NULL) AS n_missing
