-- Returns within 180 days of a first delivery, by cohort and by whether that delivery was late.
WITH bought AS (
    SELECT *, row_number() OVER (
               PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id
           ) AS turn
    FROM (${order_days})
    WHERE purchased IS NOT NULL AND customer_unique_id IS NOT NULL
), persons AS (
    SELECT f.customer_unique_id, f.refym AS cohort, f.arrived > f.promised AS was_late,
           min(n.purchased - f.arrived) AS waited
    FROM bought f
    LEFT JOIN bought n ON n.customer_unique_id = f.customer_unique_id AND n.turn > 1
                      AND n.purchased - f.arrived BETWEEN 1 AND 180
    WHERE f.turn = 1 AND f.is_delivered AND f.promised IS NOT NULL
      AND DATE '2018-09-03' - f.arrived >= 180
    GROUP BY ALL
)
SELECT cohort, was_late, count(*) AS n_customers, count(waited) AS n_returned,
       count(waited) / count(*) AS return_rate, avg(waited) AS mean_days_to_return
FROM persons
GROUP BY ALL
