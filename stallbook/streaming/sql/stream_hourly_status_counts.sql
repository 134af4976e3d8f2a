-- The distinct updates per hour and status, and how late they arrived.
SELECT date_trunc('hour', changed_at) AS hour_start, order_status, count(*) AS n_updates,
       count(*) FILTER (lag_seconds > 3600) AS n_delayed, max(lag_seconds) AS max_lag_seconds
FROM (
    SELECT DISTINCT ON (update_id) *, floor(epoch(received_at - changed_at))::BIGINT AS lag_seconds
    FROM order_updates
)
GROUP BY ALL
