-- The records of each CSV file.
SELECT file_path, view_name, count(*) FILTER (is_record) AS n_records,
       max(line_no) FILTER (is_record) AS last_line_no
FROM (${csv_lines})
GROUP BY ALL
