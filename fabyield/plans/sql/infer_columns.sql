-- Type of each matrix column inferred from its tokens.
, acc AS (SELECT * FROM m_tok WHERE export_id NOT IN (SELECT export_id FROM rejected)),
tl AS (SELECT generate_subscripts(toks, 1) - 1 AS pos, unnest(toks) AS tok FROM acc),
st AS (
  SELECT pos,
         count(*) FILTER (WHERE tok NOT IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None')) AS n_values,
         count(*) FILTER (WHERE tok NOT IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') AND regexp_full_match(tok, '[+-]?[0-9]+')) AS ints,
         count(*) FILTER (WHERE tok NOT IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None')
                          AND regexp_full_match(tok, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS nums
  FROM tl WHERE pos < (SELECT n_ref FROM ref) GROUP BY pos
)
SELECT 'c' || pos AS column, n_values,
       CASE WHEN n_values = (SELECT count(*) FROM acc) AND ints = n_values THEN 'bigint'
            WHEN nums = n_values THEN 'double' ELSE 'string' END AS inferred_type
FROM st
