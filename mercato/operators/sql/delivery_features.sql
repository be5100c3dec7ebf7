WITH w AS (
  SELECT o.*, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-05-15 00:00:00' - INTERVAL 180 DAY
    AND o.order_purchase_timestamp <= TIMESTAMP '2018-05-15 00:00:00'
)
SELECT cu AS customer_unique_id,
  avg((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0) AS mean_delivery_days,
  avg((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0) AS mean_delay_days,
  avg(CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN NULL
           WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0 ELSE 0.0 END) AS late_rate,
  avg(CASE WHEN order_status = 'canceled' THEN 1.0 ELSE 0.0 END) AS cancel_rate
FROM w GROUP BY cu
