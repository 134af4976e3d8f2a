-- Every shipment on every day that it waits, counted per seller and day.
WITH waiting AS (
    SELECT seller_id, approved, limit_day, unnest(range(
               approved::TIMESTAMP,
               least(coalesce(handed_over, arrived), DATE '2018-09-04')::TIMESTAMP,
               INTERVAL 1 DAY
           ))::DATE AS backlog_date
    FROM (${shipments})
    WHERE NOT is_lost AND approved IS NOT NULL
)
SELECT seller_id, backlog_date, count(*) AS n_waiting,
       count(*) FILTER (limit_day < backlog_date) AS n_past_limit,
       (backlog_date - min(approved))::INTEGER AS oldest_days
FROM waiting
GROUP BY seller_id, backlog_date
