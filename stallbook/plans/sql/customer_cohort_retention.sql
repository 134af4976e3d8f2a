-- The buyers of each first month who buy in each later month.
WITH bought AS (
    SELECT customer_unique_id, purchased,
           min(purchased) OVER (PARTITION BY customer_unique_id) AS joined
    FROM (${order_days})
    WHERE is_delivered AND purchased IS NOT NULL AND customer_unique_id IS NOT NULL
), activity AS (
    SELECT strftime(joined, '%Y%m') AS cohort,
           date_diff('month', joined, purchased)::INTEGER AS months_since,
           count(DISTINCT customer_unique_id) AS n_active, count(*) AS n_orders
    FROM bought
    GROUP BY ALL
), sizes AS (
    SELECT strftime(joined, '%Y%m') AS cohort, count(DISTINCT customer_unique_id) AS cohort_size
    FROM bought
    GROUP BY ALL
)
SELECT *, n_active / cohort_size AS retention FROM activity JOIN sizes USING (cohort)
