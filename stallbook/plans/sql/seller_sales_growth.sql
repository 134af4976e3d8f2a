-- Every month of a seller's trading life against a month and a year earlier.
WITH sold AS (
    SELECT seller_id, date_trunc('month', order_purchase_timestamp) AS starts, sum(price) AS amount
    FROM (${confirmed_items})
    GROUP BY ALL
), calendar AS (
    SELECT seller_id, unnest(generate_series(min(starts), max(starts), INTERVAL 1 MONTH)) AS starts
    FROM sold
    GROUP BY seller_id
), monthly AS (
    SELECT seller_id, starts, coalesce(amount, 0)::DOUBLE AS amount
    FROM calendar LEFT JOIN sold USING (seller_id, starts)
)
SELECT m.seller_id, strftime(m.starts, '%Y%m') AS refym, m.amount,
       p.amount AS prior_month_amount, y.amount AS prior_year_amount,
       m.amount / nullif(p.amount, 0) AS month_ratio, m.amount / nullif(y.amount, 0) AS year_ratio
FROM monthly m
LEFT JOIN monthly p ON p.seller_id = m.seller_id AND p.starts = m.starts - INTERVAL 1 MONTH
LEFT JOIN monthly y ON y.seller_id = m.seller_id AND y.starts = m.starts - INTERVAL 1 YEAR
