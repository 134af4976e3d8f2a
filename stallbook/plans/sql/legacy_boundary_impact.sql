-- The ledger rows that the legacy boundary doesn't reproduce.
SELECT order_id, order_item_id, seller_id, order_status, order_purchase_timestamp, price,
       freight_value,
       CASE WHEN order_status = 'delivered' THEN 'null_amount' ELSE 'lost' END AS effect
FROM (
    SELECT * FROM (${purchase_ledger})
    EXCEPT ALL
    SELECT * FROM (${purchase_ledger_legacy_boundary})
)
