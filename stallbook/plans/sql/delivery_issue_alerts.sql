-- The deadlines missed as of 2018-09-03.
WITH known AS (
    SELECT order_id, seller_id, promised, limit_day, DATE '2018-09-03' AS cutoff,
           CASE WHEN handed_over <= cutoff THEN handed_over END AS sent,
           CASE WHEN arrived <= cutoff THEN arrived END AS received
    FROM (${order_days}) LEFT JOIN (${order_sellers}) USING (order_id)
    WHERE NOT is_lost AND purchased <= cutoff
), deadlines AS (
    SELECT *, 'late_delivery' AS issue, promised AS due_date, received AS seen FROM known
    UNION ALL
    SELECT *, 'overdue_delivery', promised, cutoff FROM known WHERE received IS NULL
    UNION ALL
    SELECT *, 'late_handover', limit_day, sent FROM known
    UNION ALL
    SELECT *, 'overdue_handover', limit_day, cutoff FROM known
    WHERE received IS NULL AND sent IS NULL
)
SELECT order_id, seller_id, issue, due_date, (seen - due_date)::INTEGER AS days_late
FROM deadlines
WHERE seen > due_date
