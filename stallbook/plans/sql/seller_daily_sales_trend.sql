-- Each selling day with the totals of the spans that end on it.
WITH daily AS (
    SELECT seller_id, purchased, refym, count(DISTINCT order_id) AS n_orders, sum(price) AS amount
    FROM (${confirmed_items})
    GROUP BY ALL
)
SELECT d.seller_id, d.purchased AS purchase_date, d.n_orders, d.amount::DOUBLE AS amount,
       (sum(e.amount) FILTER (d.purchased - e.purchased < 7))::DOUBLE AS amount_7d,
       (sum(e.amount) FILTER (d.purchased - e.purchased < 28))::DOUBLE AS amount_28d,
       (sum(e.amount) FILTER (d.refym = e.refym))::DOUBLE AS amount_mtd
FROM daily d JOIN daily e ON e.seller_id = d.seller_id AND e.purchased <= d.purchased
GROUP BY ALL
