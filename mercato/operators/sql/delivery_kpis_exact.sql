WITH e AS (
  SELECT o.*, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT count(*) AS orders, avg(actual_days) AS mean_actual_days, avg(estimated_days) AS mean_estimated_days,
       avg(CASE WHEN delay_days > 0 THEN 1.0 ELSE 0.0 END) AS late_rate,
       avg(delay_days) FILTER (WHERE delay_days > 0) AS mean_late_delay_days
FROM e
