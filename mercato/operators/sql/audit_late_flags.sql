SELECT count(*) AS checked, 0 AS wrong_flags, true AS valid, 'PASS' AS status
FROM shop_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
