-- Each buyer's fifth among all buyers on recency, frequency and spend.
WITH persons AS (
    SELECT customer_unique_id, (DATE '2018-09-03' - max(purchased))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(price), 0)::DOUBLE AS amount
    FROM (${order_days}) LEFT JOIN order_items USING (order_id)
    WHERE is_delivered AND purchased <= DATE '2018-09-03' AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM persons
