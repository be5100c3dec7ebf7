WITH l AS (
  SELECT i.order_id, i.product_id, i.price, o.customer_id FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
  WHERE o.order_status IS NULL OR o.order_status NOT IN ('canceled', 'unavailable')
), ct AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS value
  FROM products p LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
), g AS (
  SELECT 'category' AS dimension, ct.value, CAST(sum(price) AS DOUBLE) AS revenue, count(DISTINCT order_id) AS orders
  FROM l JOIN ct ON ct.product_id = l.product_id GROUP BY ct.value
  UNION ALL
  SELECT 'state', b.customer_state, CAST(sum(price) AS DOUBLE), count(DISTINCT order_id)
  FROM l JOIN buyers b ON b.customer_id = l.customer_id WHERE b.customer_state IS NOT NULL GROUP BY b.customer_state
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, value) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE (dimension = 'category' AND rank <= 10) OR (dimension = 'state' AND rank <= 5)
