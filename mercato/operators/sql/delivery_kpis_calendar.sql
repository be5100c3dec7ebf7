WITH c AS (
  SELECT CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS is_late,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS late_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), a AS (
  SELECT count(*) FILTER (WHERE is_late) AS late_orders, count(*) FILTER (WHERE NOT is_late) AS on_time_orders,
         avg(late_days) FILTER (WHERE is_late) AS m, count(*) AS n FROM c
)
SELECT coalesce(100.0 * late_orders / nullif(late_orders + on_time_orders, 0), 0.0) AS late_pct,
       CAST(coalesce(m, 0.0) AS DOUBLE) AS mean_late_days, late_orders, on_time_orders,
       (SELECT count(*) FROM shop_orders) - n AS excluded_orders
FROM a
