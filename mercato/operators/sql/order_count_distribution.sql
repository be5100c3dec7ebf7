WITH cs AS (
  SELECT b.customer_unique_id, count(*) AS orders,
         CAST(coalesce(sum(p.v), 0) AS DOUBLE) AS spend,
         CAST(min(o.order_purchase_timestamp) AS DATE) AS first_order_date,
         CAST(max(o.order_purchase_timestamp) AS DATE) AS last_order_date,
         strftime(min(o.order_purchase_timestamp), '%Y-%m') AS cohort_month,
         count(*) >= 2 AS is_repeat
  FROM shop_orders o
  JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN (SELECT order_id, sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END) AS v
             FROM order_payments GROUP BY order_id) p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY b.customer_unique_id
),
b AS (SELECT CASE WHEN orders = 1 THEN 1 WHEN orders = 2 THEN 2 ELSE 3 END AS i FROM cs),
k AS (SELECT * FROM (VALUES (1, '1'), (2, '2'), (3, '3+')) t(i, bucket)),
c AS (SELECT k.i, k.bucket, count(b.i) AS customers FROM k LEFT JOIN b ON b.i = k.i GROUP BY k.i, k.bucket),
p AS (SELECT *, coalesce(100.0 * customers / nullif(sum(customers) OVER (), 0), 0.0) AS pct FROM c)
SELECT bucket, customers, pct, sum(pct) OVER (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pct FROM p
