WITH l AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, i.order_id, i.price, i.freight_value
  FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')
), g AS (
  SELECT month, CAST(sum(price) AS DOUBLE) AS price, CAST(sum(freight_value) AS DOUBLE) AS freight,
         CAST(sum(price) + sum(freight_value) AS DOUBLE) AS total, count(DISTINCT order_id) AS orders
  FROM l WHERE month BETWEEN '2017-01' AND '2018-08' GROUP BY month
)
SELECT month, price, freight, total, orders,
       100.0 * (total - lag(total) OVER (ORDER BY month)) / nullif(lag(total) OVER (ORDER BY month), 0) AS growth_pct
FROM g
