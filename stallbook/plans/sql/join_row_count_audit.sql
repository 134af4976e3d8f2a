-- The rows of the delivery table for which each lookup finds nothing.
WITH prefixes AS (SELECT zip_prefix FROM (${zip_centroids})), matched AS (
    SELECT count(*) AS n_rows, count(product_id) AS items,
           count(*) FILTER (seller_id IN (SELECT seller_id FROM sellers)) AS sellers,
           count(*) FILTER (product_id IN (SELECT product_id FROM products)) AS products,
           count(*) FILTER (
               product_category_name IN (SELECT product_category_name FROM category_translation)
           ) AS translation,
           count(*) FILTER (customer_id IN (SELECT customer_id FROM shop_customers)) AS customers,
           count(*) FILTER (customer_zip_code_prefix IN (SELECT * FROM prefixes)) AS customer_geo,
           count(*) FILTER (seller_zip_code_prefix IN (SELECT * FROM prefixes)) AS seller_geo
    FROM (${delivery_fact})
)
SELECT stage, n_rows, n_rows - n_matched AS n_unmatched
FROM matched UNPIVOT (
    n_matched FOR stage IN (
        items, sellers, products, translation, customers, customer_geo, seller_geo
    )
)
