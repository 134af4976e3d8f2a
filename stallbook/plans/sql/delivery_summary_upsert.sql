-- The delivery summary, built afresh from the updated orders.
WITH delivery_orders AS (${orders_upsert})
SELECT * FROM (${delivery_summary})
