-- The state and category codes without a name, with their holders and sales.
SELECT 'state' AS kind, seller_state AS code, count(DISTINCT seller_id) AS n_holders,
       count(order_id) AS n_items, coalesce(sum(price), 0)::DOUBLE AS amount
FROM sellers LEFT JOIN (${state_names}) USING (seller_state) LEFT JOIN order_items USING (seller_id)
WHERE state_name IS NULL
GROUP BY seller_state
UNION ALL
SELECT 'category', product_category_name, count(DISTINCT product_id), count(order_id),
       coalesce(sum(price), 0)::DOUBLE
FROM (${products_with_category}) LEFT JOIN order_items USING (product_id)
WHERE display_name IS NULL
GROUP BY product_category_name
