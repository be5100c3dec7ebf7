WITH rev AS (
  SELECT coalesce(pay.order_id, it.order_id) AS order_id, CAST(coalesce(pt, 0) AS DOUBLE) AS payment_total,
         CAST(coalesce(fr, 0) AS DOUBLE) AS freight
  FROM (SELECT order_id, sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END) AS pt FROM order_payments GROUP BY 1) pay
  FULL OUTER JOIN (SELECT order_id, sum(freight_value) AS fr FROM order_items GROUP BY 1) it ON pay.order_id = it.order_id
),
d AS (SELECT * FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL),
m AS (
  SELECT strftime(d.order_purchase_timestamp, '%Y-%m') AS month, sum(coalesce(rev.payment_total, 0)) AS payments,
         sum(coalesce(rev.freight, 0)) AS freight, count(*) AS orders
  FROM d LEFT JOIN rev ON rev.order_id = d.order_id GROUP BY 1
),
mg AS (
  SELECT *, CASE WHEN lag(payments) OVER (ORDER BY month) IS NULL THEN 0.0
                 ELSE 100.0 * (payments - lag(payments) OVER (ORDER BY month)) / nullif(lag(payments) OVER (ORDER BY month), 0) END AS growth_pct,
         row_number() OVER (ORDER BY month) AS i
  FROM m
)
SELECT month, payments, freight, orders, payments / orders AS mean_order_value, freight / nullif(payments, 0) AS freight_ratio, growth_pct FROM mg
