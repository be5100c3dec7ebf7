SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
       coalesce(c.product_category_name_english, 'Unknown') AS category_english,
       CAST(i.price AS DOUBLE) AS price, CAST(i.freight_value AS DOUBLE) AS freight_value,
       CAST(i.price + i.freight_value AS DOUBLE) AS line_total
FROM order_items i
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
