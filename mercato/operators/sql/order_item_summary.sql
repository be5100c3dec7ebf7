SELECT order_id, count(*) AS items, count(DISTINCT product_id) AS distinct_products,
       CAST(sum(price) AS DOUBLE) AS price_total, CAST(sum(freight_value) AS DOUBLE) AS freight_total,
       CAST(sum(price) + sum(freight_value) AS DOUBLE) AS order_total
FROM order_items GROUP BY order_id
