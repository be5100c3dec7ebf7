SELECT order_id,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
       CAST(isodow(order_purchase_timestamp) - 1 AS INTEGER) AS purchase_weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS purchase_hour
FROM shop_orders
