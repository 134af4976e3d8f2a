-- The ledger's items summed for every subset of month, state and category.
SELECT grouping(refym, seller_state, product_category_name)::INTEGER AS rolled_up,
       refym, seller_state, product_category_name, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_customers, count(DISTINCT seller_id) AS n_sellers,
       round(coalesce(sum(price), 0), 2) AS amount,
       round(coalesce(sum(freight_value), 0), 2) AS freight
FROM (${purchase_ledger})
WHERE order_item_id IS NOT NULL
GROUP BY CUBE (refym, seller_state, product_category_name)
HAVING count(*) > 0
