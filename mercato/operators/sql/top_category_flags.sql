WITH lines AS (
  SELECT i.order_id, p.product_category_name AS category FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
), vocab AS (
  SELECT category, CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS category_rank
  FROM lines WHERE category IS NOT NULL GROUP BY category ORDER BY count(*) DESC, category LIMIT 10
), orders AS (SELECT DISTINCT order_id FROM lines)
SELECT orders.order_id, vocab.category_rank, vocab.category,
       CASE WHEN EXISTS (SELECT 1 FROM lines l WHERE l.order_id = orders.order_id AND l.category = vocab.category) THEN 1 ELSE 0 END AS flag
FROM orders CROSS JOIN vocab
