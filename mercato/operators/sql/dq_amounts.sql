WITH n AS (
  SELECT (SELECT count(*) FROM order_items WHERE price < 0) + (SELECT count(*) FROM order_payments WHERE payment_value < 0) AS neg,
         CAST(coalesce((SELECT sum(payment_value) FROM order_payments), 0) - coalesce((SELECT sum(price + freight_value) FROM order_items), 0) AS DOUBLE) AS gap
)
SELECT 'negative_amounts' AS "check", CAST(neg AS DOUBLE) AS value, CASE WHEN neg > 0 THEN 'FAIL' ELSE 'PASS' END AS status FROM n
UNION ALL SELECT 'payment_gap', gap, 'INFO' FROM n
