-- The values in which the export differs from each order's last update before 2018-09-18.
WITH fed AS (
    SELECT * EXCLUDE (changed_at, received_at) FROM order_updates
    WHERE changed_at < TIMESTAMP '2018-09-18'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), fed_values AS (
    FROM (SELECT update_id, COLUMNS(* EXCLUDE update_id)::VARCHAR FROM fed)
    UNPIVOT INCLUDE NULLS (in_feed FOR column_name IN (COLUMNS(* EXCLUDE (order_id, update_id))))
), exported_values AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (in_export FOR column_name IN (COLUMNS(* EXCLUDE order_id)))
)
SELECT order_id, update_id, column_name, in_export, in_feed
FROM fed_values JOIN exported_values USING (order_id, column_name)
WHERE in_export IS DISTINCT FROM in_feed
UNION ALL
SELECT order_id, update_id, 'order_id', NULL, order_id
FROM fed ANTI JOIN shop_orders USING (order_id)
