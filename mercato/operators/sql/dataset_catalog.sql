SELECT 'shop_orders' AS "table", count(*) AS rows, 8 AS columns, count(*) = 0 AS is_empty FROM shop_orders
UNION ALL SELECT 'buyers', count(*), 5, count(*) = 0 FROM buyers
UNION ALL SELECT 'order_items', count(*), 7, count(*) = 0 FROM order_items
UNION ALL SELECT 'order_payments', count(*), 5, count(*) = 0 FROM order_payments
UNION ALL SELECT 'order_reviews', count(*), 6, count(*) = 0 FROM order_reviews
UNION ALL SELECT 'products', count(*), 4, count(*) = 0 FROM products
UNION ALL SELECT 'sellers', count(*), 4, count(*) = 0 FROM sellers
UNION ALL SELECT 'zip_points', count(*), 5, count(*) = 0 FROM zip_points
UNION ALL SELECT 'category_names', count(*), 2, count(*) = 0 FROM category_names
