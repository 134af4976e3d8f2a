-- The purchase ledger of the relations ledger_orders and period (opens, cutoff).
WITH purchases AS (
    SELECT o.*, o.order_purchase_timestamp AS ts, false AS is_open
    FROM ledger_orders o
    WHERE o.order_status = 'delivered'
      AND o.order_purchase_timestamp::DATE < (SELECT opens FROM period)
    UNION ALL
    SELECT o.*, o.order_purchase_timestamp, true
    FROM ledger_orders o
    WHERE o.order_purchase_timestamp::DATE
          BETWEEN (SELECT opens FROM period) AND (SELECT cutoff FROM period)
), sold AS (
    SELECT *,
           CASE WHEN is_open THEN coalesce(price, 0) ELSE price END AS paid,
           CASE WHEN is_open THEN coalesce(freight_value, 0) ELSE freight_value END AS carriage
    FROM purchases LEFT JOIN order_items USING (order_id)
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       strftime(ts, '%Y') AS pur_year, strftime(ts, '%m') AS pur_month,
       strftime(ts, '%d') AS pur_day, strftime(ts, '%H:%M:%S') AS pur_time,
       strftime(ts, '%Y%m') AS refym, order_item_id, product_id, seller_id,
       paid::DOUBLE AS price, carriage::DOUBLE AS freight_value, seller_city, seller_state,
       product_category_name, product_category_name_english, customer_unique_id,
       (paid + carriage)::DOUBLE AS price2
FROM sold
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN shop_customers USING (customer_id)
