WITH cs AS (
  SELECT b.customer_unique_id, count(*) AS orders,
         CAST(coalesce(sum(p.v), 0) AS DOUBLE) AS spend,
         CAST(min(o.order_purchase_timestamp) AS DATE) AS first_order_date,
         CAST(max(o.order_purchase_timestamp) AS DATE) AS last_order_date,
         strftime(min(o.order_purchase_timestamp), '%Y-%m') AS cohort_month,
         count(*) >= 2 AS is_repeat
  FROM shop_orders o
  JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN (SELECT order_id, sum(CASE WHEN payment_value < 0 THEN 0 ELSE payment_value END) AS v
             FROM order_payments GROUP BY order_id) p ON p.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY b.customer_unique_id
)
SELECT cohort_month, count(*) AS customers, avg(spend) AS mean_spend,
       quantile_cont(spend, 0.5) AS median_spend, quantile_cont(spend, 0.9) AS p90_spend
FROM cs GROUP BY cohort_month
