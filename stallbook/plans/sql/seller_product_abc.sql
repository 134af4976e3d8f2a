-- Each seller's products by revenue, classed by what the products before them bring.
WITH sales AS (
    SELECT seller_id, product_id, count(*) AS n_units, sum(price) AS revenue
    FROM (${confirmed_items})
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far,
           sum(revenue) OVER (PARTITION BY seller_id) AS total
    FROM sales
    WINDOW best AS (PARTITION BY seller_id ORDER BY revenue DESC, product_id)
)
SELECT seller_id, product_id, n_units, revenue::DOUBLE AS amount, place::INTEGER AS place,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A'
            WHEN so_far - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
