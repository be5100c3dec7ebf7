WITH o AS (
  SELECT b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts, o.order_status
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
),
tr AS (
SELECT cohort.cu AS customer_unique_id, last_order,
       CAST(floor((epoch_us(TIMESTAMP '2018-02-01 00:00:00') - epoch_us(last_order)) / 86400000000.0) AS INTEGER) AS days_since_last,
       CASE WHEN kept.cu IS NULL THEN 1 ELSE 0 END AS churn
FROM (SELECT cu, max(ts) AS last_order FROM o
      WHERE ts >= TIMESTAMP '2018-02-01 00:00:00' - INTERVAL 180 DAY AND ts <= TIMESTAMP '2018-02-01 00:00:00' GROUP BY cu) cohort
LEFT JOIN (SELECT DISTINCT cu FROM o WHERE order_status = 'delivered'
           AND ts > TIMESTAMP '2018-02-01 00:00:00' AND ts <= TIMESTAMP '2018-02-01 00:00:00' + INTERVAL 90 DAY) kept ON kept.cu = cohort.cu
), te AS (
SELECT cohort.cu AS customer_unique_id, last_order,
       CAST(floor((epoch_us(TIMESTAMP '2018-05-01 00:00:00') - epoch_us(last_order)) / 86400000000.0) AS INTEGER) AS days_since_last,
       CASE WHEN kept.cu IS NULL THEN 1 ELSE 0 END AS churn
FROM (SELECT cu, max(ts) AS last_order FROM o
      WHERE ts >= TIMESTAMP '2018-05-01 00:00:00' - INTERVAL 180 DAY AND ts <= TIMESTAMP '2018-05-01 00:00:00' GROUP BY cu) cohort
LEFT JOIN (SELECT DISTINCT cu FROM o WHERE order_status = 'delivered'
           AND ts > TIMESTAMP '2018-05-01 00:00:00' AND ts <= TIMESTAMP '2018-05-01 00:00:00' + INTERVAL 90 DAY) kept ON kept.cu = cohort.cu
),
s AS (
  SELECT 'train' AS split, TIMESTAMP '2018-02-01 00:00:00' AS cutoff, * FROM tr
  UNION ALL SELECT 'test', TIMESTAMP '2018-05-01 00:00:00', * FROM te
), per AS (
  SELECT split, cutoff, count(*) AS customers, avg(churn) AS churn_rate, max(last_order) AS latest_order,
         count(*) FILTER (WHERE last_order > cutoff) AS past_cutoff
  FROM s GROUP BY split, cutoff
)
SELECT per.*, past_cutoff > 0 AS leakage,
       (SELECT count(*) FROM tr JOIN te USING (customer_unique_id)) AS overlap_customers,
       (SELECT count(*) FROM te) / (SELECT count(*) FROM s) AS test_ratio,
       TIMESTAMP '2018-02-01 00:00:00' + INTERVAL 90 DAY > TIMESTAMP '2018-05-01 00:00:00' AS label_overlap
FROM per
