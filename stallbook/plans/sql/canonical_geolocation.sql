-- The points of each prefix's first city in code-point order.
SELECT * FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
QUALIFY geolocation_city = min(geolocation_city) OVER (PARTITION BY geolocation_zip_code_prefix)
