WITH e AS (
  SELECT o.*, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
g AS (
  SELECT b.customer_state, count(*) AS orders, avg(actual_days) AS mean_actual_days, avg(estimated_days) AS mean_estimated_days,
         avg(delay_days) AS mean_delay_days, avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate
  FROM e JOIN buyers b ON e.customer_id = b.customer_id GROUP BY b.customer_state HAVING count(*) > 100
)
SELECT *, CAST(row_number() OVER (ORDER BY late_rate DESC, customer_state) AS INTEGER) AS rank_worst,
       CAST(row_number() OVER (ORDER BY late_rate ASC, customer_state) AS INTEGER) AS rank_best
FROM g
