-- The distinct points more than 50 km from their prefix's median coordinates.
WITH points AS (${valid_points}), centres AS (
    SELECT zip_prefix, median(lat) AS median_lat, median(lng) AS median_lng
    FROM points
    GROUP BY zip_prefix
    HAVING count(*) >= 3
)
SELECT *, 2 * 6371.0088 * asin(sqrt(least(1,
           pow(sin(radians(lat - median_lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(median_lat))
             * pow(sin(radians(lng - median_lng) / 2), 2)
       ))) AS km
FROM (SELECT *, count(*) AS n_rows FROM points GROUP BY ALL) JOIN centres USING (zip_prefix)
WHERE km > 50
