-- The last accepted line of each order.
SELECT fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS order_status,
       try_cast(fields[4] AS TIMESTAMP) AS order_purchase_timestamp,
       try_cast(fields[5] AS TIMESTAMP) AS order_approved_at,
       try_cast(fields[6] AS TIMESTAMP) AS order_delivered_carrier_date,
       try_cast(fields[7] AS TIMESTAMP) AS order_delivered_customer_date,
       try_cast(fields[8] AS TIMESTAMP) AS order_estimated_delivery_date, file_path, line_no
FROM (${checked_records})
WHERE table_name = 'shop_orders' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_path DESC, line_no DESC) = 1
