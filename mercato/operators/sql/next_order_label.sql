WITH n AS (
  SELECT o.order_id, b.customer_unique_id, o.order_purchase_timestamp AS ts,
         lead(o.order_purchase_timestamp) OVER (PARTITION BY b.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS next_ts
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
), l AS (
  SELECT order_id, customer_unique_id, ts, (epoch_us(next_ts) - epoch_us(ts)) / 86400000000.0 AS days_to_next,
         CASE WHEN next_ts IS NOT NULL THEN CASE WHEN (epoch_us(next_ts) - epoch_us(ts)) / 86400000000.0 <= 90 THEN 1 - 1 ELSE 1 END
              WHEN (SELECT max(order_purchase_timestamp) FROM shop_orders) >= ts + INTERVAL 90 DAY THEN 1 END AS churn
  FROM n
)
SELECT order_id, customer_unique_id, days_to_next, churn FROM l WHERE churn IS NOT NULL
