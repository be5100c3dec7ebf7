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
),
rs AS (SELECT order_id, avg(review_score) AS s FROM order_reviews GROUP BY order_id),
j AS (SELECT CASE WHEN NOT is_late THEN 'on_time' WHEN days_late <= 7 THEN 'late_light' ELSE 'late_heavy' END AS delay_group, s, total_payment FROM f JOIN rs USING (order_id))
SELECT delay_group, count(*) AS orders, avg(s) AS mean_score, sum(total_payment) AS revenue, avg(total_payment) AS mean_order_value,
       avg(CASE WHEN s <= 2 THEN 1.0 ELSE 0.0 END) AS low_rating_share
FROM j GROUP BY delay_group
