-- Each prefix's most frequent city with the number and mean coordinates of its points.
SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_city AS city, count(*) AS n_points,
       avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_city IS NOT NULL
GROUP BY 1, 2
QUALIFY row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, geolocation_city
) = 1
