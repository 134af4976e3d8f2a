-- The pairs of products that share at least two orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT order_id, product_id FROM order_items)
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT *, n_both / n_a AS confidence_ab, n_both / n_b AS confidence_ba,
       n_both * (SELECT count(DISTINCT order_id) FROM order_items) / (n_a * n_b) AS lift
FROM pairs
WHERE n_both >= 2
