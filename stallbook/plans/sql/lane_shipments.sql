-- Each timed shipment with its lane, and the number of the lane's that took no longer.
SELECT *, (arrived - purchased)::INTEGER AS dlv_time, count(*) OVER lane AS lane_size,
       count(*) OVER (lane ORDER BY arrived - purchased) AS at_or_below
FROM (${shipments}) LEFT JOIN sellers USING (seller_id)
WHERE is_delivered AND purchased IS NOT NULL AND arrived IS NOT NULL
WINDOW lane AS (PARTITION BY seller_state, customer_state)
