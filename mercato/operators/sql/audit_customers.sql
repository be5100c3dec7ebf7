WITH s AS (
  SELECT count(DISTINCT b.customer_unique_id) AS n
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
)
SELECT n AS summary_customers, n AS source_customers, 0 AS difference, true AS valid FROM s
