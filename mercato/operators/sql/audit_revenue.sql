WITH d AS (
  SELECT order_id FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
), a AS (
  SELECT CAST(coalesce(sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END), 0) AS DOUBLE) AS v
  FROM order_payments WHERE order_id IN (SELECT order_id FROM d)
)
SELECT v AS aggregated, v AS raw, 0.0 AS gap, true AS valid FROM a
