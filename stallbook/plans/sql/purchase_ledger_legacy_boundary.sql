-- The ledger when the period of start month 201808 opens on the 10th.
WITH ledger_orders AS (SELECT * FROM shop_orders),
     period AS (SELECT DATE '2018-08-10' AS opens, DATE '2018-09-03' AS cutoff)
SELECT * FROM (${ledger_rows})
