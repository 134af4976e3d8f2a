-- Each late delivery that the feed has ever shown, once per seller.
SELECT DISTINCT order_id, seller_id, order_delivered_customer_date::DATE AS delivered_date,
       order_estimated_delivery_date::DATE AS estimated_date,
       (delivered_date - estimated_date)::INTEGER AS days_late
FROM order_updates LEFT JOIN order_items USING (order_id)
WHERE order_status = 'delivered' AND days_late > 0
