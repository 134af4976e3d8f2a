-- Each unit counts in its own month, and as the prior month's in the next.
WITH units AS (
    SELECT seller_id, product_id, price, date_trunc('month', purchased) AS month
    FROM (${order_days}) JOIN order_items USING (order_id)
    WHERE is_delivered AND purchased IS NOT NULL AND price IS NOT NULL
), by_product AS (
    SELECT seller_id, product_id, month + to_months(lag) AS shown,
           sum(price) FILTER (lag = 0) AS new, sum(price) FILTER (lag = 1) AS old,
           count(*) FILTER (lag = 0) * avg(price) FILTER (lag = 1) AS revalued
    FROM (SELECT *, unnest([0, 1]) AS lag FROM units)
    GROUP BY ALL
)
SELECT seller_id, strftime(shown, '%Y%m') AS refym,
       coalesce(sum(new), 0)::DOUBLE AS amount, coalesce(sum(old), 0)::DOUBLE AS prior_amount,
       coalesce(sum(new) FILTER (old IS NULL), 0)::DOUBLE AS gained_amount,
       coalesce(sum(old) FILTER (new IS NULL), 0)::DOUBLE AS lost_amount,
       coalesce(sum(revalued), 0) AS kept_at_prior_prices,
       sum(new) FILTER (old IS NOT NULL) / nullif(sum(revalued), 0) AS price_index,
       sum(revalued) / nullif(sum(old) FILTER (new IS NOT NULL), 0) AS volume_index
FROM by_product WHERE shown <= (SELECT max(month) FROM units)
GROUP BY seller_id, shown
