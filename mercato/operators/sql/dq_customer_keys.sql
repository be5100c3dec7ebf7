WITH a AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM shop_orders) AS order_customer_ids,
         (SELECT count(DISTINCT customer_id) FROM buyers) AS buyer_customer_ids,
         (SELECT count(DISTINCT customer_unique_id) FROM buyers) AS persons
)
SELECT order_customer_ids, buyer_customer_ids, order_customer_ids - buyer_customer_ids AS difference, persons,
       CASE WHEN order_customer_ids <> buyer_customer_ids THEN 'WARN' ELSE 'PASS' END AS status
FROM a
