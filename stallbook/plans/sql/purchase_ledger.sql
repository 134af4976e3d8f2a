-- The ledger for start month 201808 and cut-off day 20180903.
WITH ledger_orders AS (SELECT * FROM shop_orders),
     period AS (SELECT DATE '2018-08-01' AS opens, DATE '2018-09-03' AS cutoff)
SELECT * FROM (${ledger_rows})
