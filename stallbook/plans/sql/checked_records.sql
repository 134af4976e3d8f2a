-- Each record of the four landed tables with the first reason against it, if any.
WITH layouts (table_name, header, types) AS (VALUES
    ('shop_orders',
     'order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,'
     || 'order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date',
     ['text', 'text', 'text', 'time', 'time', 'time', 'time', 'time']),
    ('order_items',
     'order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value',
     ['text', 'number', 'text', 'text', 'time', 'money', 'money']),
    ('shop_customers',
     'customer_id,customer_unique_id,customer_zip_code_prefix,customer_state',
     ['text', 'text', 'text', 'text']),
    ('geolocation',
     'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,'
     || 'geolocation_state',
     ['text', 'degrees', 'degrees', 'text', 'text'])
), records AS (
    SELECT * FROM (${csv_lines}) JOIN layouts ON starts_with(file_name, table_name) WHERE is_record
), misfits AS (
    SELECT DISTINCT file_path, line_no, true AS has_misfit
    FROM (SELECT file_path, line_no, unnest(fields) AS field, unnest(types) AS kind FROM records)
    WHERE field <> '' AND NOT CASE kind
        WHEN 'time' THEN ${is_real_time}
        WHEN 'number' THEN regexp_full_match(field, '-?\d{1,9}')
        WHEN 'money' THEN regexp_full_match(field, '-?\d{1,9}(\.\d\d?)?')
        WHEN 'degrees' THEN regexp_full_match(field, '-?\d{1,9}(\.\d+)?')
        ELSE true END
)
SELECT file_path, line_no, table_name, line_text, [nullif(f, '') FOR f IN fields] AS fields,
       CASE WHEN line = header THEN 'header'
            WHEN records.fields IS NULL THEN 'quoting'
            WHEN len(records.fields) <> len(types) THEN 'field_count'
            WHEN records.fields[1] = '' THEN 'missing_key'
            WHEN has_misfit THEN 'bad_value' END AS reason
FROM records LEFT JOIN misfits USING (file_path, line_no)
