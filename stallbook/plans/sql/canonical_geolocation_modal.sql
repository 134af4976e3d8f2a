-- The points of each prefix's most frequent city.
SELECT g.*
FROM geolocation g
JOIN (${modal_centroids}) ON zip_prefix = geolocation_zip_code_prefix AND city = geolocation_city
