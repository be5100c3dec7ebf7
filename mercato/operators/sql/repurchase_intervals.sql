WITH d AS (
  SELECT b.customer_unique_id AS cu, o.order_id, o.order_purchase_timestamp AS ts
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
), g AS (
  SELECT cu, floor((epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY cu ORDER BY ts, order_id))) / 86400000000.0) AS gap
  FROM d
)
SELECT count(gap) AS gaps, count(DISTINCT cu) FILTER (WHERE gap IS NOT NULL) AS customers_with_gap,
       avg(gap) AS mean_gap, quantile_cont(gap, 0.5) AS median_gap,
       quantile_cont(gap, 0.25) AS p25_gap, quantile_cont(gap, 0.75) AS p75_gap
FROM g
