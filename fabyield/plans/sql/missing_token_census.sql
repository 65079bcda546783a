-- How missing readings are spelled, including readings absent from short lines.
, acc AS (SELECT * FROM m_tok WHERE export_id NOT IN (SELECT export_id FROM rejected)),
tl AS (SELECT file_id, unnest(toks) AS tok FROM acc)
SELECT tok AS token, count(*) AS cells, count(DISTINCT file_id) AS files FROM tl WHERE tok IN ('NaN', 'nan', 'NA', 'N/A', 'NULL', 'null', 'None') GROUP BY tok
UNION ALL
SELECT '<absent>', CAST(sum((SELECT n_ref FROM ref) - n_tokens) AS BIGINT), count(DISTINCT file_id)
FROM acc WHERE n_tokens < (SELECT n_ref FROM ref) HAVING count(*) > 0
