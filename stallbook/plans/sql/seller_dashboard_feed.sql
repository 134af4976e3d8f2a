-- The dashboard's overview: sales, shipping and alerts per seller and month as of 2018-09-03.
WITH sales AS (
    SELECT seller_id, refym, count(DISTINCT order_id) AS n_orders,
           count(DISTINCT customer_unique_id) AS n_customers, sum(price) AS amount,
           sum(price) FILTER (
               coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
           ) AS pending,
           sum(price) FILTER (order_status IN ('canceled', 'unavailable')) AS lost,
           sum(freight_value) AS freight
    FROM (${purchase_ledger})
    GROUP BY ALL
), shipping AS (
    SELECT seller_id, refym, count(*) AS n_delivered, avg(dlv_time) AS mean_days,
           avg(dlv_km) AS mean_km, avg((estimate_dif <= 0)::INTEGER) AS on_time_rate
    FROM (
        SELECT DISTINCT ON (order_id, seller_id) * FROM (${delivery_distance_export})
        WHERE order_delivered_customer_date <= DATE '2018-09-03'
    )
    GROUP BY ALL
), issues AS (
    SELECT seller_id, refym, histogram(issue) AS counts
    FROM (${delivery_issue_alerts}) JOIN (${order_days}) USING (order_id)
    GROUP BY ALL
)
SELECT seller_id, refym, seller_city, coalesce(state_name, 'CHK') AS state_name,
       coalesce(n_orders, 0) AS n_orders, coalesce(n_customers, 0) AS n_customers,
       round(coalesce(amount, 0), 2) AS amount, round(coalesce(pending, 0), 2) AS pending_amount,
       round(coalesce(lost, 0), 2) AS lost_amount, round(coalesce(freight, 0), 2) AS freight,
       coalesce(n_delivered, 0) AS n_delivered, mean_days, mean_km, on_time_rate,
       coalesce(counts['late_delivery'], 0)::BIGINT AS n_late_delivery,
       coalesce(counts['overdue_delivery'], 0)::BIGINT AS n_overdue_delivery,
       coalesce(counts['late_handover'], 0)::BIGINT AS n_late_handover,
       coalesce(counts['overdue_handover'], 0)::BIGINT AS n_overdue_handover
FROM sales
FULL JOIN shipping USING (seller_id, refym)
FULL JOIN issues USING (seller_id, refym)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN (${state_names}) USING (seller_state)
WHERE seller_id IS NOT NULL AND refym IS NOT NULL
