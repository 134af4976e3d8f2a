-- The delivery table's distances beside those between the prefixes' most frequent cities.
WITH modal AS (
    SELECT * FROM (${modal_centroids}) WHERE isfinite(lat) AND isfinite(lng)
), trips AS (
    SELECT refym, seller_id, dlv_time, dlv_km AS first_km, ${great_circle_km} AS modal_km
    FROM (${delivery_distance_export})
    LEFT JOIN modal a ON a.zip_prefix = seller_zip_code_prefix
    LEFT JOIN modal b ON b.zip_prefix = customer_zip_code_prefix
)
SELECT refym, seller_id, count(*) AS n_items,
       count(*) FILTER (
           (first_km IS NULL) <> (modal_km IS NULL) OR abs(first_km - modal_km) > 1
       ) AS n_changed,
       avg(first_km) AS first_mean_km, avg(modal_km) AS modal_mean_km,
       avg(dlv_time / nullif(first_km, 0)) AS first_days_per_km,
       avg(dlv_time / nullif(modal_km, 0)) AS modal_days_per_km
FROM trips
GROUP BY refym, seller_id
HAVING n_changed > 0
