-- Delivered items per month and band of 250 km.
SELECT refym, (floor(dlv_km / 250) * 250)::INTEGER AS band_km, count(*) AS n_items,
       avg(dlv_km) AS mean_km, avg(dlv_time) AS mean_days, avg(freight_value) AS mean_freight,
       sum(freight_value) FILTER (price IS NOT NULL)
           / nullif(round(sum(price) FILTER (freight_value IS NOT NULL), 2), 0) AS freight_share
FROM (${delivery_distance_export})
WHERE product_id IS NOT NULL
GROUP BY 1, 2
