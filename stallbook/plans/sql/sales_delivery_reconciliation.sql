-- The seller months with an item that only the sales or only the delivery report has.
WITH sides AS (
    SELECT *, order_id IN (SELECT order_id FROM (${purchase_ledger})) AS in_sales
    FROM (${order_days}) JOIN order_items USING (order_id)
)
SELECT refym, seller_id,
       coalesce(sum(price) FILTER (in_sales), 0)::DOUBLE AS sales_amount,
       coalesce(sum(price) FILTER (is_delivered), 0)::DOUBLE AS delivery_amount,
       coalesce(sum(price) FILTER (in_sales AND NOT is_delivered), 0)::DOUBLE AS sales_only_amount,
       coalesce(sum(price) FILTER (is_delivered AND NOT in_sales), 0)::DOUBLE
           AS delivery_only_amount
FROM sides
GROUP BY refym, seller_id
HAVING bool_or(in_sales <> is_delivered)
