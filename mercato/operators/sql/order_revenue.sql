WITH pay AS (
  SELECT order_id, sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END) AS payment_total
  FROM order_payments GROUP BY order_id
), it AS (
  SELECT order_id, sum(price) AS product_value, sum(freight_value) AS freight FROM order_items GROUP BY order_id
)
SELECT coalesce(pay.order_id, it.order_id) AS order_id,
       CAST(coalesce(payment_total, 0) AS DOUBLE) AS payment_total,
       CAST(coalesce(product_value, 0) AS DOUBLE) AS product_value,
       CAST(coalesce(freight, 0) AS DOUBLE) AS freight
FROM pay FULL OUTER JOIN it ON pay.order_id = it.order_id
