-- Each order and seller with the seller's deliveries of the 90 days before the purchase.
WITH sold AS (${shipments}), arrivals AS (
    SELECT seller_id, arrived, count(*) AS n, count(*) FILTER (arrived > promised) AS n_late
    FROM sold
    WHERE is_delivered AND promised IS NOT NULL
    GROUP BY ALL
)
SELECT s.order_id, s.seller_id, s.purchased AS purchase_date,
       coalesce(sum(n), 0)::BIGINT AS n_recent, coalesce(sum(n_late), 0)::BIGINT AS n_recent_late,
       n_recent_late / nullif(n_recent, 0) AS late_share
FROM sold s
LEFT JOIN arrivals a
       ON a.seller_id = s.seller_id AND a.arrived BETWEEN s.purchased - 90 AND s.purchased - 1
WHERE s.purchased IS NOT NULL
GROUP BY 1, 2, 3
