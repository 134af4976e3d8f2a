-- The prefixes with more than one city or state, and the city that each rule chooses.
SELECT p.*, f.city AS first_city, f.n_points AS first_points,
       m.city AS modal_city, m.n_points AS modal_points
FROM (
    SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS n_points,
           count(DISTINCT geolocation_city) AS n_cities,
           count(DISTINCT geolocation_state) AS n_states
    FROM geolocation
    WHERE geolocation_city IS NOT NULL
    GROUP BY 1
) p
JOIN (${zip_centroids}) f USING (zip_prefix)
JOIN (${modal_centroids}) m USING (zip_prefix)
WHERE n_cities > 1 OR n_states > 1
