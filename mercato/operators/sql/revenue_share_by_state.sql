WITH pay AS (SELECT order_id, sum(payment_value) AS v FROM order_payments GROUP BY order_id),
f AS (
  SELECT b.customer_state, CAST(coalesce(pay.v, 0) AS DOUBLE) AS total_payment
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id LEFT JOIN pay ON pay.order_id = o.order_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL AND b.customer_state IS NOT NULL
), g AS (SELECT customer_state, sum(total_payment) AS payments FROM f GROUP BY 1)
SELECT customer_state, payments, payments / nullif(sum(payments) OVER (), 0) AS share FROM g
