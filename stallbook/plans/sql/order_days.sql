-- Each order with its calendar dates, its month and its customer's details.
SELECT *, strftime(order_purchase_timestamp, '%Y%m') AS refym,
       order_purchase_timestamp::DATE AS purchased, order_approved_at::DATE AS approved,
       order_delivered_carrier_date::DATE AS handed_over,
       order_delivered_customer_date::DATE AS arrived,
       order_estimated_delivery_date::DATE AS promised,
       coalesce(order_status = 'delivered', false) AS is_delivered,
       coalesce(order_status IN ('canceled', 'unavailable'), false) AS is_lost
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
