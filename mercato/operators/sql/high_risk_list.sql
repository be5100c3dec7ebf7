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
s AS (SELECT lab.cu AS customer_unique_id, label, r / (r + 30.0) AS score FROM lab JOIN rec ON rec.cu = lab.cu)
SELECT row_number() OVER (ORDER BY score DESC, customer_unique_id) AS risk_rank, customer_unique_id, round_even(score, 4) AS score
FROM s WHERE score >= 0.8
