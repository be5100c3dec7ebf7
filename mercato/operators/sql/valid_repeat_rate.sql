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
  WHERE (o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable'))
  GROUP BY b.customer_unique_id
)
SELECT count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeat_customers,
       count(*) FILTER (WHERE NOT is_repeat) AS one_time_customers,
       coalesce(count(*) FILTER (WHERE is_repeat) / nullif(count(*), 0), 0.0) AS repeat_rate,
       coalesce(avg(date_diff('day', first_order_date, last_order_date)) FILTER (WHERE is_repeat), 0.0) AS mean_repeat_span_days
FROM cs
