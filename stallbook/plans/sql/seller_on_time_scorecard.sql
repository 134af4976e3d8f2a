-- Each seller's late shipments by cause, its on-time rate and its rank in its state.
WITH cards AS (
    SELECT seller_id, seller_state, count(*) AS n_shipments,
           count(*) FILTER (arrived > promised AND handed_over > limit_day) AS late_by_seller,
           count(*) FILTER (arrived > promised AND handed_over <= limit_day) AS late_by_carrier,
           count(*) FILTER (
               arrived > promised AND (handed_over IS NULL OR limit_day IS NULL)
           ) AS late_unexplained,
           count(*) FILTER (arrived <= promised) / count(*) AS on_time_rate
    FROM (${shipments}) LEFT JOIN sellers USING (seller_id)
    WHERE is_delivered AND arrived IS NOT NULL AND promised IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY on_time_rate DESC)::INTEGER AS state_rank
FROM cards
