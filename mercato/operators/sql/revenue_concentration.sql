WITH rev AS (
  SELECT coalesce(pay.order_id, it.order_id) AS order_id, CAST(coalesce(pt, 0) AS DOUBLE) AS payment_total,
         CAST(coalesce(fr, 0) AS DOUBLE) AS freight
  FROM (SELECT order_id, sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END) AS pt FROM order_payments GROUP BY 1) pay
  FULL OUTER JOIN (SELECT order_id, sum(freight_value) AS fr FROM order_items GROUP BY 1) it ON pay.order_id = it.order_id
),
dr AS (
  SELECT o.order_id, o.customer_id, rev.payment_total, rev.freight FROM shop_orders o JOIN rev ON rev.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
),
cat AS (
  SELECT p.product_category_name AS value, dr.payment_total AS revenue, CAST(i.freight_value AS DOUBLE) AS freight
  FROM dr JOIN order_items i ON i.order_id = dr.order_id JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL
),
g AS (SELECT value, sum(revenue) AS revenue FROM cat GROUP BY value),
t AS (SELECT value, revenue FROM g ORDER BY revenue DESC, value LIMIT 1)
SELECT t.value AS top_category, 100.0 * t.revenue / nullif((SELECT sum(revenue) FROM g), 0) AS top_pct,
       100.0 * t.revenue / nullif((SELECT sum(revenue) FROM g), 0) >= 10 AS concentrated FROM t
