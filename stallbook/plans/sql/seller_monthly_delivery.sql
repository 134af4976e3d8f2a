-- The delivery summary of the exported orders.
WITH delivery_orders AS (SELECT * FROM shop_orders)
SELECT * FROM (${delivery_summary})
