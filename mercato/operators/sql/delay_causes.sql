WITH d AS (
  SELECT order_id, order_delivered_carrier_date AS handed, order_delivered_customer_date > order_estimated_delivery_date AS late
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
),
s AS (
  SELECT seller_id, order_id, any_value(late) AS late, any_value(handed) IS NULL AS unknown, coalesce(bool_or(handed > shipping_limit_date), false) AS slow
  FROM order_items JOIN d USING (order_id) GROUP BY ALL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (slow) AS late_handovers, count(*) FILTER (late) AS late_orders,
       count(*) FILTER (late AND slow) AS seller_late, count(*) FILTER (late AND NOT slow AND NOT unknown) AS carrier_late,
       count(*) FILTER (late AND unknown) AS unknown_late
FROM s GROUP BY seller_id
