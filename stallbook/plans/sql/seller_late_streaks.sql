-- The runs of at least three late handovers in order of each seller's limits.
WITH delays AS (
    SELECT seller_id, order_id, limit_time, handed_over - limit_day AS delay
    FROM (${shipments})
    WHERE delay IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY limit_time, order_id) AS turn,
           row_number() OVER (
               PARTITION BY seller_id, delay > 0 ORDER BY limit_time, order_id
           ) AS turn_among_alike
    FROM delays
)
SELECT seller_id, arg_min(order_id, turn) AS first_order_id,
       arg_max(order_id, turn) AS last_order_id, min(limit_time) AS first_limit,
       max(limit_time) AS last_limit, count(*) AS n_shipments, max(delay)::INTEGER AS max_days_late
FROM numbered
WHERE delay > 0
GROUP BY seller_id, turn - turn_among_alike
HAVING count(*) >= 3
