-- The first three days of September 2018 beside those of August.
WITH sold AS (
    SELECT *, refym = '201809' AS is_current
    FROM (${order_days}) JOIN order_items USING (order_id)
    WHERE refym IN ('201808', '201809') AND day(purchased) <= 3
)
SELECT seller_id,
       count(DISTINCT order_id) FILTER (is_current) AS mtd_orders,
       count(DISTINCT customer_unique_id) FILTER (is_current) AS mtd_customers,
       coalesce(sum(price) FILTER (is_current), 0)::DOUBLE AS mtd_amount,
       count(DISTINCT order_id) FILTER (NOT is_current) AS prior_orders,
       count(DISTINCT customer_unique_id) FILTER (NOT is_current) AS prior_customers,
       coalesce(sum(price) FILTER (NOT is_current), 0)::DOUBLE AS prior_amount,
       mtd_amount / nullif(prior_amount, 0) AS amount_ratio
FROM sold
GROUP BY seller_id
