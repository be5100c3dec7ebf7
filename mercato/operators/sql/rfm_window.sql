WITH w AS (
  SELECT o.*, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-05-15 00:00:00' - INTERVAL 180 DAY
    AND o.order_purchase_timestamp <= TIMESTAMP '2018-05-15 00:00:00'
),
p AS (SELECT order_id, sum(price) AS p FROM order_items GROUP BY 1),
g AS (SELECT cu, max(order_purchase_timestamp) AS last_ts, count(*) AS frequency, CAST(coalesce(sum(p.p), 0) AS DOUBLE) AS monetary
      FROM w LEFT JOIN p ON p.order_id = w.order_id GROUP BY cu)
SELECT cu AS customer_unique_id, (epoch_us(TIMESTAMP '2018-05-15 00:00:00') - epoch_us(last_ts)) / 86400000000.0 AS recency_days,
       frequency, monetary, monetary / frequency AS mean_order_value FROM g
