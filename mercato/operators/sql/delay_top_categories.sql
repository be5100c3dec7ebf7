WITH e AS (
  SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS is_late,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT p.product_category_name AS category, count(*) AS lines,
         avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late_rate, avg(actual_days) AS mean_delivery_days
  FROM e JOIN order_items i ON i.order_id = e.order_id JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM g ORDER BY lines DESC, category LIMIT 15)
SELECT *, CAST(row_number() OVER (ORDER BY late_rate DESC, category) AS INTEGER) AS rank FROM top
