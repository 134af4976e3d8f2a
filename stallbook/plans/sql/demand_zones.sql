-- The prefixes with demand that chains of steps of at most 15 km connect.
WITH RECURSIVE demand AS (${prefix_demand}), links AS (
    SELECT a.zip_prefix, b.zip_prefix AS neighbour
    FROM demand a JOIN demand b ON ${great_circle_km} <= 15
), reached (origin, zip_prefix) AS (
    SELECT zip_prefix, zip_prefix FROM links GROUP BY zip_prefix HAVING zip_prefix = min(neighbour)
    UNION
    SELECT origin, neighbour FROM reached JOIN links USING (zip_prefix)
)
SELECT zip_prefix, n_orders, zone_id, count(*) OVER (PARTITION BY zone_id) AS zone_prefixes,
       (sum(n_orders) OVER (PARTITION BY zone_id))::BIGINT AS zone_orders
FROM demand
JOIN (SELECT zip_prefix, min(origin) AS zone_id FROM reached GROUP BY zip_prefix) USING (zip_prefix)
