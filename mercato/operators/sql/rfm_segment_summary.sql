WITH l AS (
  SELECT o.*, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
),
r AS (
  SELECT cu, CAST(floor((epoch_us(TIMESTAMP '2018-02-01 00:00:00') - epoch_us(max(order_purchase_timestamp))) / 86400000000.0) AS INTEGER) AS recency_days,
         count(*) AS frequency,
         CAST(coalesce(sum((SELECT sum(payment_value) FROM order_payments p WHERE p.order_id = l.order_id)), 0) AS DOUBLE) AS monetary
  FROM l GROUP BY cu
),
n AS (SELECT count(*) AS n FROM r),
scored AS (
  SELECT r.*,
         (SELECT count(*) FROM r w WHERE w.recency_days > r.recency_days) AS r_worse,
         (SELECT count(*) FROM r w WHERE w.frequency < r.frequency) AS f_worse,
         (SELECT count(*) FROM r w WHERE w.monetary < r.monetary) AS m_worse
  FROM r
),
s AS (
  SELECT cu, recency_days, frequency, monetary,
         CAST(least(5, floor(5.0 * r_worse / n) + 1) AS INTEGER) AS r_score,
         CAST(least(5, floor(5.0 * f_worse / n) + 1) AS INTEGER) AS f_score,
         CAST(least(5, floor(5.0 * m_worse / n) + 1) AS INTEGER) AS m_score
  FROM scored, n
),
seg AS (
SELECT cu AS customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CASE WHEN r_score >= 4 AND f_score + m_score >= 8 THEN 'champions'
            WHEN r_score >= 3 AND f_score + m_score >= 6 THEN 'loyal'
            WHEN r_score >= 4 THEN 'promising'
            WHEN f_score + m_score >= 6 THEN 'at_risk'
            ELSE 'hibernating' END AS segment
FROM s
),
o AS (
  SELECT b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts, o.order_status
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
),
lab AS (
  SELECT cohort.cu, CASE WHEN kept.cu IS NULL THEN 1 ELSE 0 END AS churn
  FROM (SELECT DISTINCT cu FROM o
        WHERE ts >= TIMESTAMP '2018-02-01 00:00:00' - INTERVAL 180 DAY AND ts <= TIMESTAMP '2018-02-01 00:00:00') cohort
  LEFT JOIN (SELECT DISTINCT cu FROM o WHERE order_status = 'delivered'
             AND ts > TIMESTAMP '2018-02-01 00:00:00' AND ts <= TIMESTAMP '2018-02-01 00:00:00' + INTERVAL 90 DAY) kept ON kept.cu = cohort.cu
),
names(segment_order, segment) AS (
  VALUES (0, 'champions'), (1, 'loyal'), (2, 'promising'), (3, 'at_risk'), (4, 'hibernating')
),
g AS (
  SELECT segment, count(*) AS customers, avg(recency_days) AS mean_recency_days, avg(frequency) AS mean_frequency,
         avg(monetary) AS mean_monetary, count(lab.churn) AS cohort_customers, avg(lab.churn) AS churn_rate
  FROM seg LEFT JOIN lab ON lab.cu = seg.customer_unique_id
  GROUP BY segment
)
SELECT names.segment_order, names.segment, coalesce(g.customers, 0) AS customers,
       coalesce(g.customers, 0) / (SELECT sum(customers) FROM g) AS share,
       mean_recency_days, mean_frequency, mean_monetary, coalesce(cohort_customers, 0) AS cohort_customers,
       CAST(churn_rate AS DOUBLE) AS churn_rate
FROM names LEFT JOIN g ON g.segment = names.segment
