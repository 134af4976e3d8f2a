-- The stages that each seller's monthly orders reach, and the mean hours of each.
WITH timed AS (
    SELECT *, epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
           epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
           epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM (${order_days}) LEFT JOIN (${order_sellers}) USING (order_id)
    WHERE purchased IS NOT NULL
)
SELECT seller_id, refym, count(*) AS n_orders, count(approved) AS n_approved,
       count(handed_over) AS n_shipped, count(arrived) AS n_delivered,
       count(*) FILTER (is_lost) AS n_lost,
       avg(approval) FILTER (approval >= 0) AS approval_hours,
       avg(handling) FILTER (handling >= 0) AS handling_hours,
       avg(transit) FILTER (transit >= 0) AS transit_hours
FROM timed
GROUP BY ALL
