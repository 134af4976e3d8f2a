-- The delivered orders within 50 km of each located seller, and those that it has items in.
WITH homes AS (
    SELECT * FROM sellers JOIN (${prefix_locations}) ON zip_prefix = seller_zip_code_prefix
), nearby AS (
    SELECT seller_id, b.zip_prefix AS customer_zip_code_prefix, n_orders
    FROM homes a JOIN (${prefix_demand}) b ON ${great_circle_km} <= 50
), own AS (
    SELECT seller_id, customer_zip_code_prefix, count(*) AS n_own
    FROM (${shipments})
    WHERE is_delivered
    GROUP BY ALL
)
SELECT seller_id, coalesce(sum(n_orders), 0)::BIGINT AS local_orders,
       coalesce(sum(n_own), 0)::BIGINT AS own_orders,
       own_orders / nullif(local_orders, 0) AS local_share
FROM homes
LEFT JOIN nearby USING (seller_id)
LEFT JOIN own USING (seller_id, customer_zip_code_prefix)
GROUP BY seller_id
