-- The ledger_rows summed per month, seller, status and category, where there is revenue.
SELECT refym, seller_id, order_status, min(seller_state) AS seller_state,
       min(seller_city) AS seller_city, ledger.product_category_name,
       min(display_name) AS product_category_name_english, coalesce(min(state_name), 'CHK') AS id,
       count(DISTINCT order_id) AS cnt_order, count(DISTINCT customer_unique_id) AS cnt_cust,
       round(sum(price), 2) AS amt_1, round(sum(price2), 2) AS amt_2,
       round(sum(freight_value), 2) AS f_value, amt_1 / nullif(cnt_cust, 0) AS unit_amt
FROM (${ledger_rows}) ledger
LEFT JOIN (${products_with_category}) USING (product_id)
LEFT JOIN (${state_names}) USING (seller_state)
GROUP BY refym, seller_id, order_status, ledger.product_category_name
HAVING amt_1 > 0
