WITH ts AS (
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
), am AS (
  WITH n AS (
    SELECT (SELECT count(*) FROM order_items WHERE price < 0) + (SELECT count(*) FROM order_payments WHERE payment_value < 0) AS neg,
           CAST(coalesce((SELECT sum(payment_value) FROM order_payments), 0) - coalesce((SELECT sum(price + freight_value) FROM order_items), 0) AS DOUBLE) AS gap
  )
  SELECT 'negative_amounts' AS "check", CAST(neg AS DOUBLE) AS value, CASE WHEN neg > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM n
  UNION ALL SELECT 'payment_gap', gap, 'INFO' FROM n
), ck AS (
  WITH a AS (
    SELECT (SELECT count(DISTINCT customer_id) FROM shop_orders) AS order_customer_ids,
           (SELECT count(DISTINCT customer_id) FROM buyers) AS buyer_customer_ids,
           (SELECT count(DISTINCT customer_unique_id) FROM buyers) AS persons
  )
  SELECT order_customer_ids, buyer_customer_ids, order_customer_ids - buyer_customer_ids AS difference, persons,
         CASE WHEN order_customer_ids <> buyer_customer_ids THEN 'WARN' ELSE 'PASS' END AS status
  FROM a
)
SELECT "check", CAST(offenders AS DOUBLE) AS value, status FROM ts
UNION ALL SELECT "check", value, status FROM am
UNION ALL SELECT 'customer_keys', CAST(difference AS DOUBLE), status FROM ck
UNION ALL SELECT 'delivered_sample', CAST(count(*) AS DOUBLE), 'INFO' FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
