WITH o AS (
  SELECT b.customer_unique_id, o.order_id, o.order_purchase_timestamp, o.order_status,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS rn
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
)
SELECT customer_unique_id, order_id, order_purchase_timestamp, order_status FROM o WHERE rn = 1
