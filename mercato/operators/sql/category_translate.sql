SELECT p.product_id, p.product_category_name,
       coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category_english
FROM products p LEFT JOIN category_names c ON p.product_category_name = c.product_category_name
