WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY s) > 1 AS copied FROM shop_orders s
),
oj AS (SELECT order_id, CASE WHEN copied THEN 'copy' WHEN customer_id IN (SELECT customer_id FROM buyers) THEN 'clean' ELSE 'no_link' END AS outcome FROM o),
good AS (SELECT order_id FROM oj WHERE outcome = 'clean'),
i AS (SELECT *, row_number() OVER (PARTITION BY s) > 1 AS copied FROM order_items s),
p AS (SELECT *, row_number() OVER (PARTITION BY s) > 1 AS copied FROM order_payments s),
r AS (SELECT *, row_number() OVER (PARTITION BY s) > 1 AS copied FROM order_reviews s),
judged AS (
  SELECT 'shop_orders' AS "table", outcome FROM oj
  UNION ALL SELECT 'order_items', CASE WHEN copied THEN 'copy' WHEN price < 0 OR freight_value < 0 THEN 'negative'
    WHEN order_id IN (FROM good) AND product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers) THEN 'clean' ELSE 'no_link' END FROM i
  UNION ALL SELECT 'order_payments', CASE WHEN copied THEN 'copy' WHEN payment_value < 0 THEN 'negative' WHEN order_id IN (FROM good) THEN 'clean' ELSE 'no_link' END FROM p
  UNION ALL SELECT 'order_reviews', CASE WHEN copied THEN 'copy' WHEN order_id IN (FROM good) THEN 'clean' ELSE 'no_link' END FROM r
)
SELECT t."table", u.outcome, count(j.outcome) AS rows
FROM (VALUES ('shop_orders'), ('order_items'), ('order_payments'), ('order_reviews')) t("table")
CROSS JOIN (VALUES ('copy'), ('negative'), ('no_link'), ('clean')) u(outcome)
LEFT JOIN judged j ON j."table" = t."table" AND j.outcome = u.outcome
GROUP BY ALL
