-- The located prefixes with their number of delivered orders.
SELECT zip_prefix, count(*) AS n_orders, lat, lng
FROM (${order_days}) JOIN (${prefix_locations}) ON zip_prefix = customer_zip_code_prefix
WHERE is_delivered
GROUP BY ALL
