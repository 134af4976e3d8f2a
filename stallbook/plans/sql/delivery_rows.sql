-- The delivery table, with distances, of the relation delivery_orders.
WITH centroids AS (${zip_centroids}), located AS (
    SELECT * FROM centroids WHERE isfinite(lat) AND isfinite(lng)
), dated AS (
    SELECT order_id, customer_id, product_id, seller_id, price, freight_value,
           order_purchase_timestamp::DATE AS purchased, order_approved_at::DATE AS approved,
           order_delivered_carrier_date::DATE AS handed_over,
           order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised, shipping_limit_date::DATE AS limit_day
    FROM delivery_orders LEFT JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
)
SELECT order_id, customer_id, strftime(purchased, '%Y') AS pur_year,
       strftime(purchased, '%Y%m') AS refym, purchased AS order_purchase_timestamp,
       approved AS order_approved_at, handed_over AS order_delivered_carrier_date,
       arrived AS order_delivered_customer_date, promised AS order_estimated_delivery_date,
       limit_day AS shipping_limit_date, (handed_over - approved)::INTEGER AS carrier_dif,
       (arrived - promised)::INTEGER AS estimate_dif,
       (handed_over - limit_day)::INTEGER AS reliabl_dif,
       (arrived - purchased)::INTEGER AS dlv_time, product_id, seller_id,
       d.price::DOUBLE AS price, d.freight_value::DOUBLE AS freight_value, seller_city,
       seller_state, seller_zip_code_prefix, product_category_name, product_category_name_english,
       customer_unique_id, customer_zip_code_prefix, (d.price + d.freight_value)::DOUBLE AS price2,
       buyer.lat AS cust_lat, buyer.lng AS cust_lng, shop.lat AS seller_lat, shop.lng AS seller_lng,
       ${great_circle_km} AS dlv_km
FROM dated d
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN centroids buyer ON buyer.zip_prefix = customer_zip_code_prefix
LEFT JOIN centroids shop ON shop.zip_prefix = seller_zip_code_prefix
LEFT JOIN located a ON a.zip_prefix = seller_zip_code_prefix
LEFT JOIN located b ON b.zip_prefix = customer_zip_code_prefix
