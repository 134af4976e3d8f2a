-- Parcels that on 2018-09-03 are slower than 90% of comparable arrivals of the last 365 days.
WITH parcels AS (
    SELECT *, unnest(['lane', 'destination', 'marketplace']) AS basis,
           unnest([[seller_state, customer_state], [customer_state], []]) AS states
    FROM (${shipments}) LEFT JOIN sellers USING (seller_id)
    WHERE purchased <= DATE '2018-09-03' AND NOT is_lost
), usual AS (
    SELECT states AS scope,
           list_sort(list(arrived - handed_over))[(9 * count(*) + 9) // 10] AS usual_days
    FROM parcels
    WHERE DATE '2018-09-03' - arrived BETWEEN 0 AND 364 AND arrived >= handed_over
    GROUP BY basis, states
    HAVING count(*) >= 10 OR basis = 'marketplace'
)
SELECT order_id, seller_id, seller_state, customer_state,
       (DATE '2018-09-03' - handed_over)::INTEGER AS days_in_transit,
       (promised - DATE '2018-09-03')::INTEGER AS days_left, usual_days::INTEGER AS usual_days,
       basis
FROM parcels JOIN usual ON scope IS NOT DISTINCT FROM states
WHERE (arrived IS NULL OR arrived > DATE '2018-09-03') AND promised >= DATE '2018-09-03'
QUALIFY row_number() OVER (PARTITION BY order_id, seller_id ORDER BY len(states) DESC) = 1
    AND DATE '2018-09-03' - handed_over > usual.usual_days
