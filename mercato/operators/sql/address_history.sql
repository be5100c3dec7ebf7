WITH o AS (
  SELECT b.customer_unique_id, b.customer_zip_code_prefix AS zip, s.order_purchase_timestamp AS ts, s.order_id
  FROM shop_orders s JOIN buyers b USING (customer_id) WHERE b.customer_zip_code_prefix IS NOT NULL
),
m AS (SELECT *, lag(zip) OVER w IS DISTINCT FROM zip AS moved FROM o WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)),
n AS (SELECT *, CAST(sum(CAST(moved AS INTEGER)) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS INTEGER) AS period FROM m),
p AS (SELECT customer_unique_id, period, min(zip) AS zip_code_prefix, min(ts) AS valid_from, count(*) AS orders FROM n GROUP BY ALL)
SELECT customer_unique_id, period, zip_code_prefix, valid_from, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY period) AS valid_to, orders
FROM p
