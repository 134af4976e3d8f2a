-- The open period of the ledger by day and status.
SELECT order_purchase_timestamp::DATE AS purchase_date, order_status,
       count(DISTINCT order_id) AS n_orders, count(*) FILTER (order_item_id IS NULL) AS n_itemless,
       count(order_item_id) AS n_items, round(sum(price), 2) AS amount,
       round(sum(freight_value), 2) AS freight
FROM (${purchase_ledger})
WHERE refym >= '201808'
GROUP BY 1, 2
