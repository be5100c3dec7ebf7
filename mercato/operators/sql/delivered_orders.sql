SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date
FROM shop_orders
WHERE order_status = 'delivered'
  AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
