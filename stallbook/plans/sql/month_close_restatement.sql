-- August 2018 as exported, of any status, against its delivered orders after the change feed.
WITH provisional AS (
    SELECT order_id, true AS was_reported FROM shop_orders
    WHERE strftime(order_purchase_timestamp, '%Y%m') = '201808'
), confirmed AS (
    SELECT order_id, true AS stays FROM (${orders_upsert})
    WHERE strftime(order_purchase_timestamp, '%Y%m') = '201808' AND order_status = 'delivered'
)
SELECT seller_id, count(was_reported) AS provisional_orders,
       coalesce(sum(amount) FILTER (was_reported), 0)::DOUBLE AS provisional_amount,
       count(stays) AS confirmed_orders,
       coalesce(sum(amount) FILTER (stays), 0)::DOUBLE AS confirmed_amount,
       count(*) FILTER (stays IS NULL) AS dropped_orders,
       coalesce(sum(amount) FILTER (stays IS NULL), 0)::DOUBLE AS dropped_amount
FROM provisional FULL JOIN confirmed USING (order_id) JOIN (${order_sellers}) USING (order_id)
GROUP BY seller_id
