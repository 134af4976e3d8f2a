-- Each known order once for each of its sellers.
SELECT * FROM (${order_days}) JOIN (${order_sellers}) USING (order_id)
