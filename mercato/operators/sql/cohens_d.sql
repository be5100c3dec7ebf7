WITH pay AS (SELECT order_id FROM order_payments GROUP BY order_id),
e AS (
  SELECT o.order_id, (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS delay
  FROM shop_orders o
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), s AS (
  SELECT CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late_light' ELSE 'late_heavy' END AS g, avg(r.review_score) AS score
  FROM e JOIN order_reviews r ON r.order_id = e.order_id GROUP BY e.order_id, e.delay
), m AS (SELECT g, count(*) AS n, avg(score) AS mean, var_samp(score) AS v FROM s GROUP BY g),
groups AS (SELECT * FROM (VALUES ('late_light'), ('late_heavy')) t(late_group))
SELECT late_group, coalesce(o.n, 0) AS n1, coalesce(l.n, 0) AS n2,
  CASE WHEN coalesce(o.n, 0) < 2 OR coalesce(l.n, 0) < 2 THEN 0.0
       WHEN sqrt(((o.n - 1) * o.v + (l.n - 1) * l.v) / (o.n + l.n - 2)) = 0 THEN 0.0
       ELSE (o.mean - l.mean) / sqrt(((o.n - 1) * o.v + (l.n - 1) * l.v) / (o.n + l.n - 2)) END AS d
FROM groups LEFT JOIN m l ON l.g = groups.late_group LEFT JOIN (SELECT * FROM m WHERE g = 'on_time') o ON true
