WITH l AS (
  SELECT i.* FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')
), a AS (SELECT CAST(coalesce(sum(price), 0) AS DOUBLE) AS p, CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS f, count(DISTINCT order_id) AS n FROM l)
SELECT p AS price_total, f AS freight_total, f / nullif(p + f, 0) AS freight_share, n AS orders, p / nullif(n, 0) AS mean_price_per_order FROM a
