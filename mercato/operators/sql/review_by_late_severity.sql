WITH c AS (
  SELECT order_id, date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS late_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), j AS (
  SELECT c.order_id, r.review_score,
         CASE WHEN late_days IS NULL OR late_days <= 0 THEN 'on_time' WHEN late_days <= 7 THEN '1_7'
              WHEN late_days <= 30 THEN '8_30' ELSE 'over_30' END AS band
  FROM c LEFT JOIN order_reviews r ON r.order_id = c.order_id
)
SELECT band, count(*) AS rows, count(DISTINCT order_id) AS orders, avg(review_score) AS mean_score,
       count(*) FILTER (WHERE review_score <= 3) / nullif(count(review_score), 0) AS low_share
FROM j GROUP BY band
