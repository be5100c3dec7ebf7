WITH c AS (
  SELECT order_id, customer_id,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS is_late,
         date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS late_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), u AS (
  SELECT 'state' AS dimension, b.customer_state AS value, is_late, late_days FROM c JOIN buyers b ON b.customer_id = c.customer_id
  UNION ALL
  SELECT 'category', p.product_category_name, is_late, late_days
  FROM c JOIN order_items i ON i.order_id = c.order_id JOIN products p ON p.product_id = i.product_id
  UNION ALL
  SELECT 'seller', s.seller_id, is_late, late_days
  FROM c JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) s ON s.order_id = c.order_id
), g AS (
  SELECT dimension, value, count(*) AS units, count(*) FILTER (WHERE is_late) AS late_units,
         count(*) FILTER (WHERE is_late) / count(*) AS late_rate,
         CAST(coalesce(avg(late_days) FILTER (WHERE is_late), 0) AS DOUBLE) AS mean_late_days
  FROM u WHERE value IS NOT NULL GROUP BY dimension, value HAVING count(*) >= 10
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY late_rate DESC, value) AS INTEGER) AS rank FROM g
)
SELECT * FROM r WHERE rank <= 15
