-- The updates that left an order open and silent for more than 168 hours.
WITH silences AS (
    SELECT update_id, order_id, order_status, changed_at AS stalled_since,
           lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS resumed_at,
           epoch(coalesce(resumed_at, max(changed_at) OVER ()) - changed_at) AS silent_seconds
    FROM (SELECT DISTINCT ON (update_id) * FROM order_updates)
)
SELECT * EXCLUDE (silent_seconds), floor(silent_seconds / 3600)::BIGINT AS silent_hours
FROM silences
WHERE silent_seconds > 168 * 3600
  AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
