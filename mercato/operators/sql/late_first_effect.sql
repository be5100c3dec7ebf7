WITH o AS (
  SELECT b.customer_unique_id AS person, b.customer_state AS state, s.order_id, s.order_purchase_timestamp AS ts, s.order_delivered_customer_date AS d,
         epoch_us(s.order_delivered_customer_date - s.order_estimated_delivery_date) / 86400e6 AS delay,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY s.order_purchase_timestamp, s.order_id) AS i
  FROM shop_orders s JOIN buyers b USING (customer_id)
  WHERE s.order_status = 'delivered' AND s.order_delivered_customer_date IS NOT NULL AND s.order_estimated_delivery_date IS NOT NULL
),
f AS (
  SELECT *, strftime(ts, '%Y-%m') AS month, CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 7 THEN 'late_light' ELSE 'late_heavy' END AS delay_group,
         CAST(EXISTS (SELECT 1 FROM o x WHERE x.person = o.person AND x.i > 1 AND x.ts > o.d AND x.ts <= o.d + INTERVAL 90 DAY) AS INTEGER) AS back
  FROM o WHERE i = 1 AND d <= (SELECT max(ts) FROM o) - INTERVAL 90 DAY
),
e AS (SELECT state, month, avg(back) AS expected FROM f WHERE delay_group = 'on_time' GROUP BY ALL)
SELECT delay_group, count(expected) AS customers, count(*) - count(expected) AS unmatched, avg(back) FILTER (expected IS NOT NULL) AS return_rate,
       avg(expected) AS expected_rate, avg(back) FILTER (expected IS NOT NULL) - avg(expected) AS effect
FROM f LEFT JOIN e ON f.month = e.month AND f.state IS NOT DISTINCT FROM e.state
WHERE delay_group <> 'on_time' GROUP BY delay_group
