WITH l AS (
  SELECT o.*, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
),
r AS (
  SELECT cu, CAST(floor((epoch_us(TIMESTAMP '2018-02-01 00:00:00') - epoch_us(max(order_purchase_timestamp))) / 86400000000.0) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(sum((SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = l.order_id)), 0) AS DOUBLE) AS monetary
  FROM l GROUP BY cu
)
SELECT cu AS customer_unique_id, recency_days, frequency, monetary FROM r
