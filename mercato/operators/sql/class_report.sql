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
c AS (
  SELECT count(*) FILTER (WHERE score >= 0.8 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.8 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score < 0.8 AND label <> 1) AS tn, count(*) FILTER (WHERE score < 0.8 AND label = 1) AS fn, count(*) AS n
  FROM s
),
k AS (
  SELECT '0' AS class, coalesce(tn / nullif(tn + fn, 0), 0.0) AS precision, coalesce(tn / nullif(tn + fp, 0), 0.0) AS recall, tn + fp AS support FROM c
  UNION ALL
  SELECT '1', coalesce(tp / nullif(tp + fp, 0), 0.0), coalesce(tp / nullif(tp + fn, 0), 0.0), tp + fn FROM c
),
k2 AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1 FROM k)
SELECT class, precision, recall, f1, support FROM k2
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM k2
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
  coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0), coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), sum(support) FROM k2
