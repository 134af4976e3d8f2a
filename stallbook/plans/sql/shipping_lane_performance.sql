-- Delivery days and lateness per lane.
SELECT seller_state, customer_state, count(*) AS n_shipments, avg(dlv_time) AS mean_days,
       min(dlv_time) FILTER (at_or_below >= 0.5 * lane_size) AS median_days,
       min(dlv_time) FILTER (at_or_below >= 0.9 * lane_size) AS p90_days,
       avg((arrived > promised)::INTEGER) AS late_share
FROM (${lane_shipments})
GROUP BY ALL
