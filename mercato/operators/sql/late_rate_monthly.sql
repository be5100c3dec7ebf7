WITH e AS (
  SELECT o.*, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS orders,
       count(*) FILTER (WHERE delay_days > 0) AS late_orders, count(*) FILTER (WHERE delay_days > 0) / count(*) AS late_rate
FROM e GROUP BY 1
