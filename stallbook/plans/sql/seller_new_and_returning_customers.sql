-- Each seller's months split by whether the buyer is new to that seller.
WITH sold AS (
    SELECT *,
           CASE WHEN customer_unique_id IS NULL THEN 'unknown'
                WHEN refym = min(refym) OVER (PARTITION BY seller_id, customer_unique_id) THEN 'new'
                ELSE 'returning' END AS kind
    FROM (${confirmed_items})
)
SELECT seller_id, refym,
       count(DISTINCT customer_unique_id) FILTER (kind = 'new') AS new_customers,
       count(DISTINCT customer_unique_id) FILTER (kind = 'returning') AS returning_customers,
       coalesce(sum(price) FILTER (kind = 'new'), 0)::DOUBLE AS new_amount,
       coalesce(sum(price) FILTER (kind = 'returning'), 0)::DOUBLE AS returning_amount,
       coalesce(sum(price) FILTER (kind = 'unknown'), 0)::DOUBLE AS unknown_amount
FROM sold
GROUP BY seller_id, refym
