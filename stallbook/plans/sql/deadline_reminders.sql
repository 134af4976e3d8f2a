-- The open deadlines from 2018-09-03 through three days later.
WITH under_way AS (
    SELECT * FROM (${shipments})
    WHERE purchased <= DATE '2018-09-03' AND NOT is_lost
      AND (arrived IS NULL OR arrived > DATE '2018-09-03')
), deadlines AS (
    SELECT *, 'delivery' AS deadline, promised AS due_date FROM under_way
    UNION ALL
    SELECT *, 'handover', limit_day FROM under_way
    WHERE handed_over IS NULL OR handed_over > DATE '2018-09-03'
)
SELECT order_id, seller_id, amount::DOUBLE AS amount, deadline, due_date,
       (due_date - DATE '2018-09-03')::INTEGER AS days_left
FROM deadlines
WHERE due_date BETWEEN DATE '2018-09-03' AND DATE '2018-09-06'
