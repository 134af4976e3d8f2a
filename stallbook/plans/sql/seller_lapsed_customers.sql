-- Repeat buyers of a seller whose last order there is more than 180 days old.
WITH sold AS (
    SELECT * FROM (${confirmed_items})
    WHERE purchased <= DATE '2018-09-03' AND customer_unique_id IS NOT NULL
), relations AS (
    SELECT seller_id, customer_unique_id, count(DISTINCT order_id) AS n_orders,
           sum(price)::DOUBLE AS amount, max(purchased) AS last_purchase_date
    FROM sold
    GROUP BY ALL
)
SELECT r.*,
       EXISTS (
           SELECT 1 FROM sold s
           WHERE s.customer_unique_id = r.customer_unique_id AND s.seller_id <> r.seller_id
             AND s.purchased > r.last_purchase_date
       ) AS buys_elsewhere
FROM relations r
WHERE n_orders >= 2 AND DATE '2018-09-03' - last_purchase_date > 180
