WITH f AS (
  SELECT coalesce(c.product_category_name_english, 'Unknown') AS category_english, CAST(i.price AS DOUBLE) AS price
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names c ON c.product_category_name = p.product_category_name
), g AS (SELECT category_english, sum(price) AS revenue FROM f GROUP BY 1),
r AS (SELECT category_english, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS share,
             CAST(row_number() OVER (ORDER BY revenue DESC, category_english) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 10
