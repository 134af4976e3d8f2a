-- The rows and the revenue of the five core outputs.
SELECT 'canonical_geolocation' AS output_name, count(*) AS n_rows, NULL::DOUBLE AS amount
FROM (${canonical_geolocation})
UNION ALL
SELECT 'purchase_ledger', count(*), round(sum(price), 2) FROM (${purchase_ledger})
UNION ALL
SELECT 'seller_monthly_sales', count(*), round(sum(amt_1), 2) FROM (${seller_monthly_sales})
UNION ALL
SELECT 'delivery_distance_export', count(*), round(sum(price), 2) FROM (${delivery_distance_export})
UNION ALL
SELECT 'seller_monthly_delivery', count(*), round(sum(sum_amt), 2) FROM (${seller_monthly_delivery})
