-- Each seller's mean price for a product and month, beside that of the other sellers.
WITH units AS (SELECT * FROM (${confirmed_items}) WHERE price > 0), own AS (
    SELECT refym, product_id, seller_id, count(*) AS n_units, avg(price::DOUBLE) AS mean_price
    FROM units
    GROUP BY ALL
), compared AS (
    SELECT own.*, count(DISTINCT units.seller_id) AS n_rivals, avg(price::DOUBLE) AS rival_price
    FROM own JOIN units USING (refym, product_id)
    WHERE units.seller_id <> own.seller_id
    GROUP BY ALL
)
SELECT *, mean_price / rival_price AS price_ratio FROM compared
