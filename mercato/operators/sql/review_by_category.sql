WITH cats AS (
  SELECT i.order_id, coalesce(c.product_category_name_english, 'Unknown') AS category, count(*) AS lines
  FROM order_items i
  LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
  GROUP BY 1, 2
), d AS (
  SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS is_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), rev AS (
  SELECT order_id, review_score FROM (
    SELECT order_id, review_score, row_number() OVER (PARTITION BY order_id
             ORDER BY review_answer_timestamp DESC NULLS FIRST, review_id ASC) AS rn
    FROM (SELECT DISTINCT order_id, review_id, review_score, review_answer_timestamp FROM order_reviews)
  ) WHERE rn = 1
)
SELECT cats.category, count(*) AS orders, sum(cats.lines) AS lines, count(rev.review_score) AS reviewed_orders,
       avg(rev.review_score) AS mean_review_score,
       CASE WHEN count(rev.review_score) > 0
            THEN count(*) FILTER (WHERE rev.review_score <= 2) / count(rev.review_score) END AS low_rating_share,
       avg(CAST(d.is_late AS DOUBLE)) AS late_rate
FROM cats JOIN d ON d.order_id = cats.order_id
LEFT JOIN rev ON rev.order_id = cats.order_id
GROUP BY cats.category
