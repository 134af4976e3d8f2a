-- The lines of the CSV files, with their unquoted fields; those of a misquoted line are null.
WITH trimmed AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           regexp_replace(line_text, '\r\z', '') AS line
    FROM source_lines
    WHERE ends_with(file_path, '.csv')
), cleaned AS (
    SELECT * REPLACE (
               CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
           )
    FROM trimmed
)
SELECT *, split_part(split_part(file_name, '.csv', 1), '_dataset', 1) AS view_name,
       coalesce(line_no > 1 AND line <> '', false) AS is_record,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS fields
FROM cleaned
