WITH routes AS (
  SELECT i.order_id, coalesce(s.seller_state, 'unknown') AS seller_state, count(*) AS lines
  FROM order_items i LEFT JOIN sellers s ON s.seller_id = i.seller_id
  GROUP BY 1, 2
), d AS (
  SELECT o.order_id, coalesce(b.customer_state, 'unknown') AS customer_state,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         order_delivered_customer_date > order_estimated_delivery_date AS is_late
  FROM shop_orders o LEFT JOIN buyers b ON b.customer_id = o.customer_id
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
)
SELECT r.seller_state, d.customer_state, r.seller_state = d.customer_state AS same_state,
       count(*) AS shipments, sum(r.lines) AS lines, avg(actual_days) AS mean_delivery_days,
       avg(estimated_days) AS mean_estimated_days, avg(CAST(is_late AS DOUBLE)) AS late_rate
FROM d JOIN routes r ON r.order_id = d.order_id
GROUP BY r.seller_state, d.customer_state
