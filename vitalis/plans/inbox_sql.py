"""Equivalent DuckDB SQL for the triage of waiting files, over the delivered tables."""

INBOX_TRIAGE_SQL = """WITH loaded AS (
  SELECT content, min(file_id) AS file_id
  FROM (SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS content FROM csv_lines GROUP BY file_id)
  GROUP BY content
),
waiting AS (
  SELECT f.*, coalesce(content, '') AS content, coalesce(lower(checksum) <> md5(coalesce(content, '')), false) AS damaged
  FROM inbox_files f
  LEFT JOIN (SELECT file_id, string_agg(line, chr(10) ORDER BY line_no) AS content FROM inbox_lines GROUP BY file_id) USING (file_id)
),
traced AS (
  SELECT w.*, coalesce(
    (SELECT l.file_id FROM loaded l WHERE l.content = w.content),
    (SELECT arg_min(e.file_id, (e.received_at, e.file_id)) FROM waiting e
     WHERE NOT e.damaged AND e.content = w.content AND (e.received_at, e.file_id) < (w.received_at, w.file_id))) AS original
  FROM waiting w
)
SELECT file_id,
       CASE WHEN damaged THEN 'damaged' WHEN original IS NOT NULL THEN 'redelivery' WHEN revision > 1 THEN 'revision' ELSE 'new' END AS status,
       CASE WHEN NOT damaged THEN original END AS original_file_id
FROM traced"""
