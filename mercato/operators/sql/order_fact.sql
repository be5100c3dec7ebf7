WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id),
d AS (
  SELECT o.order_id, b.customer_unique_id, b.customer_state, o.order_purchase_timestamp,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_estimated_delivery_date)) / 86400000000.0 AS delay_days,
         CAST(coalesce(pay.v, 0) AS DOUBLE) AS total_payment
  FROM shop_orders o
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN pay ON pay.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       actual_days, estimated_days, delay_days, delay_days > 0 AS is_late,
       CASE WHEN delay_days > 0 THEN delay_days ELSE 0.0 END AS days_late, total_payment
FROM d
