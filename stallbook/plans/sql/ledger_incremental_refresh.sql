-- The ledger of the next period, built afresh from the updated orders.
WITH ledger_orders AS (${orders_upsert}),
     period AS (SELECT DATE '2018-09-01' AS opens, DATE '2018-10-03' AS cutoff)
SELECT * FROM (${ledger_rows})
