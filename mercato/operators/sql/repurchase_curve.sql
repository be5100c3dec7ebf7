WITH o AS (
  SELECT b.customer_unique_id AS person, s.order_purchase_timestamp AS ts,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY s.order_purchase_timestamp, s.order_id) AS i
  FROM shop_orders s JOIN buyers b USING (customer_id)
  WHERE s.order_status = 'delivered' AND s.order_delivered_customer_date IS NOT NULL AND s.order_estimated_delivery_date IS NOT NULL
),
people AS (
  SELECT CAST(floor(epoch_us(coalesce(b.ts, (SELECT max(ts) FROM o)) - a.ts) / 86400e6) AS INTEGER) AS day, b.ts IS NOT NULL AS returned
  FROM (SELECT * FROM o WHERE i = 1) a LEFT JOIN (SELECT * FROM o WHERE i = 2) b USING (person)
),
days AS (
  SELECT d.day, (SELECT count(*) FROM people p WHERE p.day >= d.day) AS at_risk, count(*) AS returned
  FROM people d WHERE d.returned GROUP BY d.day
)
SELECT day, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY day) AS not_returned FROM days
