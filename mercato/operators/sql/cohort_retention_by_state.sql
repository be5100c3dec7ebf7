WITH d AS (
  SELECT b.customer_unique_id AS cu, o.order_id, o.order_purchase_timestamp AS ts, b.customer_state AS st
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), r AS (
  SELECT cu, ts, st,
         row_number() OVER (PARTITION BY cu ORDER BY ts, order_id NULLS FIRST, st NULLS FIRST) AS rn
  FROM d
), f AS (SELECT cu, ts AS first_ts, st AS customer_state FROM r WHERE rn = 1),
a AS (
  SELECT DISTINCT d.cu, strftime(f.first_ts, '%Y-%m') AS cohort_month, f.customer_state,
         CAST((year(d.ts) - year(f.first_ts)) * 12 + month(d.ts) - month(f.first_ts) AS INTEGER) AS age
  FROM d JOIN f ON d.cu = f.cu
), s AS (
  SELECT strftime(first_ts, '%Y-%m') AS cohort_month, customer_state, count(*) AS cohort_size
  FROM f GROUP BY 1, 2
)
SELECT a.cohort_month, a.customer_state, a.age, count(*) AS active, s.cohort_size,
       count(*) / s.cohort_size AS retention_rate
FROM a JOIN s ON a.cohort_month = s.cohort_month AND a.customer_state IS NOT DISTINCT FROM s.customer_state
GROUP BY a.cohort_month, a.customer_state, a.age, s.cohort_size
