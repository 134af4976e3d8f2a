-- The delivery table of the relation delivery_orders, summed per month and seller.
SELECT refym, min(seller_state) AS seller_state, min(seller_city) AS seller_city, seller_id,
       avg(COLUMNS(['carrier_dif', 'estimate_dif', 'reliabl_dif', 'dlv_time'])),
       avg(d.dlv_time / nullif(d.dlv_km, 0)) AS dlv_time_km,
       avg(d.dlv_time / nullif(d.freight_value, 0)) AS dlv_time_fv,
       count(DISTINCT customer_unique_id) AS cnt_cust, count(DISTINCT order_id) AS cnt_ord,
       round(sum(d.price), 2) AS sum_amt, round(sum(d.price2), 2) AS sum_amt2,
       round(sum(d.freight_value), 2) AS freight_value
FROM (${delivery_rows}) d
GROUP BY refym, seller_id
