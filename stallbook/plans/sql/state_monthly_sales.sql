-- The ledger's items summed per month and name of the seller's state.
SELECT refym, coalesce(state_name, 'CHK') AS state_name, count(DISTINCT seller_id) AS n_sellers,
       count(DISTINCT order_id) AS n_orders, round(coalesce(sum(price), 0), 2) AS amount
FROM (${purchase_ledger}) LEFT JOIN (${state_names}) USING (seller_state)
WHERE order_item_id IS NOT NULL
GROUP BY 1, 2
