WITH rows AS (
  SELECT b.customer_unique_id AS cu, p.payment_type, p.payment_installments
  FROM order_payments p JOIN shop_orders o ON o.order_id = p.order_id JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
), vocab AS (SELECT DISTINCT payment_type FROM rows),
per AS (SELECT cu, count(*) AS n, avg(payment_installments) AS mean_installments FROM rows GROUP BY cu),
cnt AS (SELECT cu, payment_type, count(*) AS c FROM rows GROUP BY cu, payment_type)
SELECT per.cu AS customer_unique_id, vocab.payment_type, coalesce(cnt.c, 0) / per.n AS share, per.mean_installments
FROM per CROSS JOIN vocab LEFT JOIN cnt ON cnt.cu = per.cu AND cnt.payment_type = vocab.payment_type
