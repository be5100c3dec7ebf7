WITH d AS (
  SELECT order_id,
         CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), po AS (
  SELECT order_id, seller_id, count(*) AS lines, sum(price) AS price, sum(freight_value) AS freight
  FROM order_items GROUP BY order_id, seller_id
), rs AS (SELECT order_id, avg(review_score) AS s FROM order_reviews GROUP BY order_id)
SELECT po.seller_id, count(*) AS orders, sum(lines) AS lines, CAST(sum(price) AS DOUBLE) AS revenue,
       CAST(sum(freight) AS DOUBLE) AS freight, avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_rate,
       avg(actual_days) AS mean_delivery_days, avg(rs.s) AS mean_review
FROM po JOIN d ON d.order_id = po.order_id LEFT JOIN rs ON rs.order_id = po.order_id
GROUP BY po.seller_id
