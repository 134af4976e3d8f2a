-- Each delivered item with lead times, coordinates and distance.
WITH delivery_orders AS (SELECT * FROM shop_orders)
SELECT * FROM (${delivery_rows})
