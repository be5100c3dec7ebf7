WITH a AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp > order_delivered_customer_date) AS after_n,
         count(*) FILTER (WHERE order_approved_at IS NULL) + count(*) FILTER (WHERE order_delivered_carrier_date IS NULL)
           + count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS nulls_n
  FROM shop_orders
)
SELECT 'purchase_after_delivery' AS "check", after_n AS offenders, total, CASE WHEN after_n > 0 THEN 'WARN' ELSE 'PASS' END AS status FROM a
UNION ALL
SELECT 'null_timestamps', nulls_n, total, CASE WHEN nulls_n < 0.05 * total THEN 'PASS' ELSE 'WARN' END FROM a
