-- Each order and seller with the seller's amount and earliest shipping limit in it.
SELECT order_id, seller_id, coalesce(sum(price), 0) AS amount,
       min(shipping_limit_date) AS limit_time, min(shipping_limit_date)::DATE AS limit_day
FROM order_items
GROUP BY order_id, seller_id
