-- The summary rows that differ from those for start month 201807 and cut-off day 20180827.
WITH earlier AS (
    WITH ledger_orders AS (SELECT * FROM shop_orders),
         period AS (SELECT DATE '2018-07-01' AS opens, DATE '2018-08-27' AS cutoff)
    SELECT * FROM (${sales_summary})
), runs AS (
    SELECT *, struct_pack(cnt_order, cnt_cust, amt_1, amt_2, f_value) AS figures
    FROM (SELECT 1 AS run, * FROM earlier UNION ALL SELECT 2, * FROM (${seller_monthly_sales}))
), compared AS (
    SELECT refym, seller_id, order_status, product_category_name,
           any_value(figures) FILTER (run = 1) AS old, any_value(figures) FILTER (run = 2) AS new
    FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (old, new),
       CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       new.*, old.amt_1 AS old_amt_1
FROM compared WHERE old IS DISTINCT FROM new
