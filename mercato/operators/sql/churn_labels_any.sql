WITH o AS (
  SELECT b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
), cohort AS (
  SELECT cu, count(*) AS obs_orders FROM o
  WHERE ts >= TIMESTAMP '2018-05-15 00:00:00' - INTERVAL 180 DAY AND ts <= TIMESTAMP '2018-05-15 00:00:00'
  GROUP BY cu
), later AS (
  SELECT DISTINCT cu FROM o
  WHERE ts > TIMESTAMP '2018-05-15 00:00:00' AND ts <= TIMESTAMP '2018-05-15 00:00:00' + INTERVAL 90 DAY
)
SELECT cohort.cu AS customer_unique_id, obs_orders, CASE WHEN later.cu IS NULL THEN 1 ELSE 0 END AS churn
FROM cohort LEFT JOIN later ON later.cu = cohort.cu
