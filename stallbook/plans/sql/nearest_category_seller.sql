-- For each prefix and category bought there, the closest of all sellers of that category.
WITH located AS (${prefix_locations}), sold AS (
    SELECT * FROM (${order_days}) JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE is_delivered
), wanted AS (
    SELECT zip_prefix, lat, lng, product_category_name, count(DISTINCT order_id) AS n_orders
    FROM sold JOIN located ON zip_prefix = customer_zip_code_prefix
    GROUP BY ALL
), offered AS (
    SELECT DISTINCT zip_prefix, lat, lng, product_category_name, seller_id
    FROM sold JOIN sellers USING (seller_id) JOIN located ON zip_prefix = seller_zip_code_prefix
)
SELECT a.zip_prefix, product_category_name, n_orders, seller_id, ${great_circle_km} AS km
FROM wanted a JOIN offered b USING (product_category_name)
QUALIFY row_number() OVER (
    PARTITION BY a.zip_prefix, product_category_name ORDER BY round(km, 6), seller_id
) = 1
