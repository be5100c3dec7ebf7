WITH lab AS (
  SELECT cohort.cu, CASE WHEN kept.cu IS NULL THEN 1 ELSE 0 END AS label
  FROM (SELECT b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
        WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-05-01 00:00:00' - INTERVAL 180 DAY
          AND o.order_purchase_timestamp <= TIMESTAMP '2018-05-01 00:00:00' GROUP BY 1) cohort
  LEFT JOIN (SELECT DISTINCT b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
             WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp > TIMESTAMP '2018-05-01 00:00:00'
               AND o.order_purchase_timestamp <= TIMESTAMP '2018-05-01 00:00:00' + INTERVAL 90 DAY) kept ON kept.cu = cohort.cu
),
rec AS (
  SELECT b.customer_unique_id AS cu,
         floor((epoch_us(TIMESTAMP '2018-05-01 00:00:00') - epoch_us(max(o.order_purchase_timestamp))) / 86400000000.0) AS r
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-05-01 00:00:00' GROUP BY 1
),
s AS (SELECT lab.cu AS customer_unique_id, label, r / (r + 30.0) AS score FROM lab JOIN rec ON rec.cu = lab.cu),
pts AS (
  SELECT DISTINCT s1.score AS threshold,
    (SELECT count(*) FROM s s2 WHERE s2.score >= s1.score AND s2.label = 1) AS tp,
    (SELECT count(*) FROM s s2 WHERE s2.score >= s1.score AND s2.label <> 1) AS fp
  FROM s s1
),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label <> 1) AS n FROM s),
m AS (
  SELECT threshold, tp / (SELECT p FROM tot) - fp / (SELECT n FROM tot) AS j,
         coalesce(2.0 * (tp / (tp + fp)) * (tp / (SELECT p FROM tot)) / nullif(tp / (tp + fp) + tp / (SELECT p FROM tot), 0), 0.0) AS f1
  FROM pts
)
SELECT 'youden' AS metric, threshold, j AS value FROM (SELECT * FROM m ORDER BY j DESC, threshold DESC LIMIT 1)
UNION ALL
SELECT 'f1', threshold, f1 FROM (SELECT * FROM m ORDER BY f1 DESC, threshold ASC LIMIT 1)
