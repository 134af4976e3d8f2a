-- The items of the orders in the feed, summed under each order's latest month and status.
SELECT strftime(order_purchase_timestamp, '%Y%m') AS refym, seller_id, order_status,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0)::DOUBLE AS amount,
       coalesce(sum(freight_value), 0)::DOUBLE AS freight
FROM (${latest_updates}) JOIN order_items USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
