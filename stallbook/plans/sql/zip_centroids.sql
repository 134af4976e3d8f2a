-- Each prefix's first city with the number and mean coordinates of its points.
SELECT geolocation_zip_code_prefix AS zip_prefix, min(geolocation_city) AS city,
       count(*) AS n_points, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
FROM (${canonical_geolocation})
GROUP BY zip_prefix
