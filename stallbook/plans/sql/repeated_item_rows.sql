-- The items that occur more than once, and what all but one of their copies add.
SELECT order_id, order_item_id, min(seller_id) AS seller_id, count(*) AS n_copies,
       (sum(price) - min(price))::DOUBLE AS excess_price,
       (sum(freight_value) - min(freight_value))::DOUBLE AS excess_freight
FROM order_items
GROUP BY order_id, order_item_id
HAVING count(*) > 1
