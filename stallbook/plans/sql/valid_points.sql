-- The points that have a prefix and lie on the globe.
SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat AS lat, geolocation_lng AS lng
FROM geolocation
WHERE zip_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
  -- DuckDB skips a range test that the file's statistics pass, and those leave out NaN.
  AND isfinite(geolocation_lat) AND isfinite(geolocation_lng)
