-- The fields of the well-formed records, counted per view and column name.
WITH lines AS (SELECT * FROM (${csv_lines})), headers AS (
    SELECT file_path, view_name, [lower(title) FOR title IN coalesce(
        any_value(coalesce(fields, string_split(line, ','))) FILTER (line_no = 1), [''])] AS titles
    FROM lines GROUP BY file_path, view_name
), names AS (
    SELECT file_path, view_name, len(titles) AS width, place,
           CASE WHEN titles[place] = '' OR list_contains(titles[1:place - 1], titles[place])
                THEN '_c' || (place - 1) ELSE titles[place] END AS column_name
    FROM (SELECT *, generate_subscripts(titles, 1) AS place FROM headers)
), counted AS (
    SELECT names.view_name, column_name, fields[place] AS value, count(fields[place]) AS n
    FROM names
    LEFT JOIN lines ON lines.file_path = names.file_path AND is_record AND len(fields) = width
    GROUP BY 1, 2, 3
)
SELECT view_name, column_name, coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS n_empty,
       coalesce(sum(n) FILTER (value <> ''), 0)::BIGINT AS n_values,
       count(*) FILTER (value <> '') AS n_distinct,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_count
FROM counted GROUP BY ALL
