-- The prefixes that chains of shared state and city names connect.
WITH RECURSIVE mentions AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix,
           geolocation_state AS state, geolocation_city AS city
    FROM geolocation
    WHERE zip_prefix IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL
), links AS (
    SELECT DISTINCT a.zip_prefix, b.zip_prefix AS neighbour
    FROM mentions a JOIN mentions b USING (state, city)
), reached (origin, zip_prefix) AS (
    SELECT zip_prefix, zip_prefix FROM links GROUP BY zip_prefix HAVING zip_prefix = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (zip_prefix)
), members AS (
    SELECT zip_prefix, min(origin) AS cluster_id FROM reached GROUP BY zip_prefix
), clusters AS (
    SELECT cluster_id, count(DISTINCT zip_prefix) AS n_prefixes,
           count(DISTINCT (state, city)) AS n_names
    FROM members JOIN mentions USING (zip_prefix)
    GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
