-- The ten sellers with most revenue in each month and category.
WITH sales AS (
    SELECT refym, product_category_name, seller_id, count(DISTINCT order_id) AS n_orders,
           sum(price) AS revenue
    FROM (${confirmed_items}) LEFT JOIN products USING (product_id)
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT refym, product_category_name,
       row_number() OVER (market ORDER BY revenue DESC, seller_id)::INTEGER AS place,
       seller_id, n_orders, revenue::DOUBLE AS amount,
       revenue::DOUBLE / (sum(revenue) OVER market)::DOUBLE AS market_share
FROM sales
WINDOW market AS (PARTITION BY refym, product_category_name)
QUALIFY place <= 10
