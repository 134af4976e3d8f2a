-- The files and records of each table in the landing folder.
SELECT view_name, count(DISTINCT file_path) AS n_files, count(*) FILTER (is_record) AS n_records,
       first(CASE WHEN line_no = 1 THEN line END ORDER BY file_path, line_no) AS header
FROM (${csv_lines})
GROUP BY view_name
