-- Each order and way in which its times are wrong.
SELECT order_id, violation, order_status, floor(epoch(gap))::BIGINT AS gap_seconds
FROM (
    SELECT *, 'approved_before_purchase' AS violation,
           order_purchase_timestamp - order_approved_at AS gap
    FROM shop_orders WHERE order_approved_at < order_purchase_timestamp
    UNION ALL
    SELECT *, 'carrier_before_approval', order_approved_at - order_delivered_carrier_date
    FROM shop_orders WHERE order_delivered_carrier_date < order_approved_at
    UNION ALL
    SELECT *, 'delivered_before_carrier',
           order_delivered_carrier_date - order_delivered_customer_date
    FROM shop_orders WHERE order_delivered_customer_date < order_delivered_carrier_date
    UNION ALL
    SELECT *, 'missing_purchase', NULL FROM shop_orders WHERE order_purchase_timestamp IS NULL
    UNION ALL
    SELECT *, 'delivered_without_date', NULL FROM shop_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
    UNION ALL
    SELECT *, 'date_without_delivered', NULL FROM shop_orders
    WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
)
