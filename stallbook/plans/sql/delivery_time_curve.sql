-- The Kaplan-Meier curve of the days from purchase to arrival, per month, as of 2018-09-03.
WITH waits AS (
    SELECT refym, least(arrived, DATE '2018-09-03') - purchased AS waited,
           coalesce(arrived <= DATE '2018-09-03', false) AS has_arrived
    FROM (${order_days})
    WHERE purchased <= DATE '2018-09-03' AND NOT is_lost
      AND coalesce(arrived >= purchased, NOT is_delivered)
), steps AS (
    SELECT refym, days, count(*) FILTER (waited >= days) AS n_under_way,
           count(*) FILTER (waited = days AND has_arrived) AS n_arrived
    FROM (SELECT DISTINCT refym, waited::INTEGER AS days FROM waits WHERE has_arrived)
    JOIN waits USING (refym)
    GROUP BY refym, days
)
SELECT *, 1 - product(1 - n_arrived / n_under_way) OVER (
           PARTITION BY refym ORDER BY days
       ) AS share_arrived
FROM steps
