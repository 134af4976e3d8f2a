-- The sales summary, with the accepted raw records standing in for three of the tables.
WITH accepted AS (
    SELECT * FROM (${checked_records}) WHERE reason IS NULL
), shop_orders AS (${load_orders_csv}), order_items AS (
    SELECT fields[1] AS order_id, try_cast(fields[2] AS INTEGER) AS order_item_id,
           fields[3] AS product_id, fields[4] AS seller_id,
           try_cast(fields[6] AS DECIMAL(18, 2)) AS price,
           try_cast(fields[7] AS DECIMAL(18, 2)) AS freight_value
    FROM accepted
    WHERE table_name = 'order_items'
), shop_customers AS (
    SELECT fields[1] AS customer_id, fields[2] AS customer_unique_id
    FROM accepted
    WHERE table_name = 'shop_customers'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT * FROM (${seller_monthly_sales})
