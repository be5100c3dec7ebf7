SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM shop_orders
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
