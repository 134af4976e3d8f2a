-- The shipments beyond the upper fence of lanes with at least ten.
SELECT order_id, seller_id, seller_state, customer_state, dlv_time,
       min(dlv_time) FILTER (at_or_below >= 0.25 * lane_size) OVER route AS q1_days,
       min(dlv_time) FILTER (at_or_below >= 0.75 * lane_size) OVER route AS q3_days
FROM (${lane_shipments})
WHERE lane_size >= 10
WINDOW route AS (PARTITION BY seller_state, customer_state)
QUALIFY dlv_time > q3_days + 1.5 * (q3_days - q1_days)
