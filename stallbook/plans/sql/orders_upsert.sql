-- Every order in its latest state.
SELECT * FROM (${latest_updates})
UNION ALL
SELECT *, NULL, NULL FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
