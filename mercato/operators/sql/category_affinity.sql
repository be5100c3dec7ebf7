WITH named AS (
  SELECT p.product_id, coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products p LEFT JOIN category_names c USING (product_category_name)
),
has AS (
  SELECT DISTINCT b.customer_unique_id AS person, n.category
  FROM order_items i JOIN named n USING (product_id) JOIN shop_orders s USING (order_id) JOIN buyers b USING (customer_id)
  WHERE n.category <> 'unknown' AND s.order_status = 'delivered'
    AND s.order_delivered_customer_date IS NOT NULL AND s.order_estimated_delivery_date IS NOT NULL
),
one AS (SELECT category, count(*) AS n FROM has GROUP BY category),
two AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS customers
  FROM has a JOIN has b ON a.person = b.person AND a.category < b.category GROUP BY ALL
)
SELECT category_a, category_b, customers, a.n AS customers_a, b.n AS customers_b, customers / a.n AS share_a, customers / b.n AS share_b,
       customers * (SELECT count(DISTINCT person) FROM has) / (a.n * b.n) AS lift
FROM two JOIN one a ON a.category = category_a JOIN one b ON b.category = category_b
