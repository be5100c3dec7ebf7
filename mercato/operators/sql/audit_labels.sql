WITH o AS (
  SELECT b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts, o.order_status
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
),
lab AS (
SELECT cohort.cu AS customer_unique_id, last_order,
       CAST(floor((epoch_us(TIMESTAMP '2018-02-01 00:00:00') - epoch_us(last_order)) / 86400000000.0) AS INTEGER) AS days_since_last,
       CASE WHEN kept.cu IS NULL THEN 1 ELSE 0 END AS churn
FROM (SELECT cu, max(ts) AS last_order FROM o
      WHERE ts >= TIMESTAMP '2018-02-01 00:00:00' - INTERVAL 180 DAY AND ts <= TIMESTAMP '2018-02-01 00:00:00' GROUP BY cu) cohort
LEFT JOIN (SELECT DISTINCT cu FROM o WHERE order_status = 'delivered'
           AND ts > TIMESTAMP '2018-02-01 00:00:00' AND ts <= TIMESTAMP '2018-02-01 00:00:00' + INTERVAL 90 DAY) kept ON kept.cu = cohort.cu
),
later AS (
  SELECT cu FROM o WHERE order_status = 'delivered'
    AND ts > TIMESTAMP '2018-02-01 00:00:00' AND ts <= TIMESTAMP '2018-02-01 00:00:00' + INTERVAL 90 DAY
)
SELECT count(*) AS customers,
       count(*) FILTER (WHERE churn <> CASE WHEN EXISTS (SELECT 1 FROM later WHERE later.cu = lab.customer_unique_id) THEN 0 ELSE 1 END) AS mismatches,
       avg(CASE WHEN churn = 1 THEN 1.0 ELSE 0.0 END) AS churn_share,
       avg(CASE WHEN churn = 0 THEN 1.0 ELSE 0.0 END) AS retained_share
FROM lab
