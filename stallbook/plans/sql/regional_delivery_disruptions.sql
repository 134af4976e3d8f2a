-- Each state's missed promises per week before 2018-09-03, against its eight weeks before.
WITH weeks AS (
    SELECT customer_state, date_trunc('week', promised)::DATE AS week_start, count(*) AS n_due,
           count(*) FILTER (arrived IS NULL OR arrived > promised) AS n_missed
    FROM (${order_days}) WHERE promised < DATE '2018-09-03' AND NOT is_lost
    GROUP BY ALL
), based AS (
    SELECT w.*, coalesce(sum(b.n_due), 0)::BIGINT AS base_due,
           coalesce(sum(b.n_missed), 0)::BIGINT AS base_missed
    FROM weeks w
    LEFT JOIN weeks b ON b.customer_state IS NOT DISTINCT FROM w.customer_state
                     AND w.week_start - b.week_start BETWEEN 7 AND 56
    GROUP BY ALL
)
SELECT * EXCLUDE (p),
       (n_missed / n_due - base_missed / nullif(base_due, 0))
           / nullif(sqrt(p * (1 - p) * (1 / n_due + 1 / nullif(base_due, 0))), 0) AS z_score,
       coalesce(z_score > 3.09, false) AS disrupted
FROM (SELECT *, (n_missed + base_missed) / (n_due + base_due) AS p FROM based)
