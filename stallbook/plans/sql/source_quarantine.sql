-- The rejected lines.
SELECT file_path, line_no, table_name, reason, line_text
FROM (${checked_records})
WHERE reason IS NOT NULL
