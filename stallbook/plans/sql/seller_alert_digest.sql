-- Each seller's overdue deliveries as of 2018-09-03, with the five worst.
SELECT seller_id, count(*) AS n_overdue, max(days_late) AS max_days_late,
       sum(amount)::DOUBLE AS amount_at_risk,
       array_to_string(list(order_id ORDER BY days_late DESC, order_id)[1:5], ',') AS worst_orders
FROM (${delivery_issue_alerts}) JOIN (${order_sellers}) USING (order_id, seller_id)
WHERE issue = 'overdue_delivery'
GROUP BY seller_id
