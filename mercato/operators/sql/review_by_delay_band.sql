WITH e AS (
  SELECT o.*, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS actual_days,
         (epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS estimated_days,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay_days
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
r AS (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews),
lr AS (SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id) AS rn FROM r),
j AS (SELECT CASE WHEN delay_days <= 0 THEN 'on_time' WHEN delay_days <= 7 THEN 'up_to_7' WHEN delay_days <= 14 THEN 'up_to_14' ELSE 'over_14' END AS band, review_score
      FROM e JOIN lr ON lr.order_id = e.order_id AND lr.rn = 1),
bands AS (SELECT * FROM (VALUES ('on_time'), ('up_to_7'), ('up_to_14'), ('over_14')) t(band))
SELECT bands.band, count(j.band) AS reviews, avg(j.review_score) AS mean_score FROM bands LEFT JOIN j ON j.band = bands.band GROUP BY bands.band
