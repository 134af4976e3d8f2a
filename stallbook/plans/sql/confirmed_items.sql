-- The item rows of delivered orders with a purchase time; a null price is 0.
SELECT * REPLACE (coalesce(price, 0) AS price)
FROM (${order_days}) JOIN order_items USING (order_id)
WHERE is_delivered AND purchased IS NOT NULL
