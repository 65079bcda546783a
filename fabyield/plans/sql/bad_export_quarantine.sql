-- Offending lines of rejected exports, one row per fault.
SELECT t.export_id, t.file_id, t.line_no, 'too_many_tokens' AS reason
FROM m_tok t JOIN widths w USING (export_id) WHERE t.n_tokens > w.width
UNION ALL
SELECT export_id, file_id, line_no, 'bad_reading' FROM m_tok WHERE bad
UNION ALL
SELECT export_id, file_id, line_no, 'width_mismatch' FROM m_tok
WHERE unit_pos = 0 AND n_tokens IS DISTINCT FROM (SELECT n_ref FROM ref)
UNION ALL
SELECT export_id, file_id, line_no, 'bad_label' FROM l_checked WHERE bad
