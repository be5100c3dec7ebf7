WITH g AS (
  SELECT p.product_category_name AS category, CAST(sum(i.price + i.freight_value) AS DOUBLE) AS gross
  FROM order_items i JOIN products p ON p.product_id = i.product_id
  WHERE p.product_category_name IS NOT NULL AND i.order_id IN (
    SELECT order_id FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      AND order_estimated_delivery_date IS NOT NULL)
  GROUP BY 1
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY gross DESC, category) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 5
