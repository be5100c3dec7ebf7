WITH o AS (
  SELECT o.order_id, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp <= TIMESTAMP '2018-02-01 00:00:00'
), rv AS (SELECT o.cu, avg(r.review_score) AS mean_review FROM o JOIN order_reviews r ON r.order_id = o.order_id GROUP BY o.cu),
ct AS (
  SELECT o.cu, count(DISTINCT coalesce(p.product_category_name, 'unknown')) AS categories
  FROM o JOIN order_items i ON i.order_id = o.order_id LEFT JOIN products p ON p.product_id = i.product_id GROUP BY o.cu
)
SELECT c.cu AS customer_unique_id, rv.mean_review, coalesce(ct.categories, 0) AS categories
FROM (SELECT DISTINCT cu FROM o) c LEFT JOIN rv ON rv.cu = c.cu LEFT JOIN ct ON ct.cu = c.cu
