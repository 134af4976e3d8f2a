-- The key values that point at nothing.
SELECT problem, key_value, count(*) AS n_rows
FROM (
    SELECT 'item_without_order' AS problem, order_id AS key_value
    FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'order_without_items', order_id FROM shop_orders ANTI JOIN order_items USING (order_id)
    UNION ALL
    SELECT 'unknown_seller', seller_id FROM order_items ANTI JOIN sellers USING (seller_id)
    UNION ALL
    SELECT 'unknown_product', product_id FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT 'unknown_customer', customer_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'unknown_customer_zip', customer_zip_code_prefix
    FROM shop_customers
    ANTI JOIN geolocation ON customer_zip_code_prefix = geolocation_zip_code_prefix
    UNION ALL
    SELECT 'unknown_seller_zip', seller_zip_code_prefix
    FROM sellers ANTI JOIN geolocation ON seller_zip_code_prefix = geolocation_zip_code_prefix
)
GROUP BY ALL
