-- The accepted lines of the point files.
SELECT file_path, line_no, fields[1] AS geolocation_zip_code_prefix,
       try_cast(fields[2] AS DOUBLE) AS geolocation_lat,
       try_cast(fields[3] AS DOUBLE) AS geolocation_lng,
       fields[4] AS geolocation_city, fields[5] AS geolocation_state
FROM (${checked_records})
WHERE table_name = 'geolocation' AND reason IS NULL
