-- Each item with each day of handover after its limit that the feed has shown.
SELECT DISTINCT order_id, order_item_id, order_delivered_carrier_date::DATE AS carrier_date,
       seller_id, shipping_limit_date::DATE AS limit_date,
       (carrier_date - limit_date)::INTEGER AS days_late
FROM order_items JOIN order_updates USING (order_id)
WHERE days_late > 0
