-- The runs of equal status among each order's distinct updates.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, update_id) AS turn,
           row_number() OVER (
               PARTITION BY order_id, order_status ORDER BY changed_at, update_id
           ) AS turn_in_status
    FROM (SELECT DISTINCT ON (update_id) * FROM order_updates)
), periods AS (
    SELECT order_id, order_status, min(turn) AS first_turn, min(changed_at) AS valid_from,
           count(*) AS n_updates
    FROM numbered
    GROUP BY order_id, order_status, turn - turn_in_status
)
SELECT order_id, (row_number() OVER in_turn)::INTEGER AS period_no, order_status, valid_from,
       lead(valid_from) OVER in_turn AS valid_to,
       lead(valid_from) OVER in_turn IS NULL AS is_current, n_updates
FROM periods
WINDOW in_turn AS (PARTITION BY order_id ORDER BY first_turn)
