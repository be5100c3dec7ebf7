WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id),
e AS (
  SELECT o.*, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
f AS (
  SELECT e.order_id, b.customer_unique_id, b.customer_state, e.order_purchase_timestamp, e.delay_days,
         e.delay_days > 0 AS is_late, CASE WHEN e.delay_days > 0 THEN e.delay_days ELSE 0.0 END AS days_late,
         CAST(coalesce(pay.v, 0) AS DOUBLE) AS total_payment
  FROM e LEFT JOIN buyers b ON e.customer_id = b.customer_id LEFT JOIN pay ON pay.order_id = e.order_id
)
SELECT customer_state, count(*) AS orders, count(*) FILTER (WHERE is_late) AS late_orders,
       count(*) FILTER (WHERE is_late) / count(*) AS late_rate,
       coalesce(quantile_cont(days_late, 0.5) FILTER (WHERE is_late), 0.0) AS median_days_late,
       coalesce(quantile_cont(days_late, 0.9) FILTER (WHERE is_late), 0.0) AS p90_days_late
FROM f WHERE customer_state IS NOT NULL GROUP BY customer_state
