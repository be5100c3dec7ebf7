WITH e AS (
  SELECT order_id, (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), r AS (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews),
lr AS (SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id) AS rn FROM r),
j AS (SELECT delay_days, review_score FROM e JOIN lr ON lr.order_id = e.order_id AND lr.rn = 1)
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_pop(delay_days) > 0 AND stddev_pop(review_score) > 0 THEN corr(delay_days, review_score) END AS r FROM j
