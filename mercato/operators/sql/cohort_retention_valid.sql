WITH d AS (
  SELECT b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE (o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')) AND o.order_purchase_timestamp IS NOT NULL
), f AS (SELECT cu, min(ts) AS first_ts FROM d GROUP BY cu),
a AS (
  SELECT DISTINCT d.cu, strftime(f.first_ts, '%Y-%m') AS cohort_month,
         CAST((year(d.ts) - year(f.first_ts)) * 12 + month(d.ts) - month(f.first_ts) AS INTEGER) AS age
  FROM d JOIN f ON d.cu = f.cu
), s AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.age, count(*) AS active, s.cohort_size,
       count(*) / s.cohort_size AS retention_rate
FROM a JOIN s ON a.cohort_month = s.cohort_month
GROUP BY a.cohort_month, a.age, s.cohort_size
