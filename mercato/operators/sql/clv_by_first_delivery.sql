WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.order_id, b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS is_late,
         CAST(coalesce(pay.v, 0) AS DOUBLE) AS total_payment
  FROM shop_orders o
  JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN pay ON pay.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL AND b.customer_unique_id IS NOT NULL
),
per AS (
  SELECT cu, arg_min(is_late, (ts, order_id)) AS first_late, count(*) AS orders, sum(total_payment) AS spend
  FROM f GROUP BY cu
)
SELECT first_late, count(*) AS customers, avg(spend) AS mean_spend, quantile_cont(spend, 0.5) AS median_spend,
       quantile_cont(spend, 0.9) AS p90_spend, avg(orders) AS mean_orders
FROM per GROUP BY first_late
