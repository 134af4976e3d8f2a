-- Each order's first and last update.
SELECT order_id, last(order_status ORDER BY changed_at, update_id) AS order_status,
       last(promised ORDER BY changed_at, update_id) AS estimated_date,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       count(DISTINCT update_id) AS n_updates,
       (estimated_date - first(promised ORDER BY changed_at, update_id))::INTEGER
           AS promise_slip_days
FROM (SELECT *, order_estimated_delivery_date::DATE AS promised FROM order_updates)
GROUP BY order_id
