SELECT 'shop_orders' AS "table", 'order_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'customer_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_status' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL) AS nulls,
       count(*) FILTER (WHERE order_status IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_purchase_timestamp' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_approved_at' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_approved_at IS NULL) AS nulls,
       count(*) FILTER (WHERE order_approved_at IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_delivered_carrier_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS nulls,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_delivered_customer_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS nulls,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS "table", 'order_estimated_delivery_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS nulls,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) / nullif(count(*), 0) AS null_rate FROM shop_orders
UNION ALL
SELECT 'buyers' AS "table", 'customer_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_id IS NULL) / nullif(count(*), 0) AS null_rate FROM buyers
UNION ALL
SELECT 'buyers' AS "table", 'customer_unique_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_unique_id IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_unique_id IS NULL) / nullif(count(*), 0) AS null_rate FROM buyers
UNION ALL
SELECT 'buyers' AS "table", 'customer_zip_code_prefix' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) / nullif(count(*), 0) AS null_rate FROM buyers
UNION ALL
SELECT 'buyers' AS "table", 'customer_city' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_city IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_city IS NULL) / nullif(count(*), 0) AS null_rate FROM buyers
UNION ALL
SELECT 'buyers' AS "table", 'customer_state' AS "column", count(*) AS rows, count(*) FILTER (WHERE customer_state IS NULL) AS nulls,
       count(*) FILTER (WHERE customer_state IS NULL) / nullif(count(*), 0) AS null_rate FROM buyers
UNION ALL
SELECT 'order_items' AS "table", 'order_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'order_item_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_item_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_item_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'product_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'seller_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE seller_id IS NULL) AS nulls,
       count(*) FILTER (WHERE seller_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'shipping_limit_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE shipping_limit_date IS NULL) AS nulls,
       count(*) FILTER (WHERE shipping_limit_date IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'price' AS "column", count(*) AS rows, count(*) FILTER (WHERE price IS NULL) AS nulls,
       count(*) FILTER (WHERE price IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'freight_value' AS "column", count(*) AS rows, count(*) FILTER (WHERE freight_value IS NULL) AS nulls,
       count(*) FILTER (WHERE freight_value IS NULL) / nullif(count(*), 0) AS null_rate FROM order_items
UNION ALL
SELECT 'order_payments' AS "table", 'order_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_sequential' AS "column", count(*) AS rows, count(*) FILTER (WHERE payment_sequential IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_sequential IS NULL) / nullif(count(*), 0) AS null_rate FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_type' AS "column", count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_type IS NULL) / nullif(count(*), 0) AS null_rate FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_installments' AS "column", count(*) AS rows, count(*) FILTER (WHERE payment_installments IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_installments IS NULL) / nullif(count(*), 0) AS null_rate FROM order_payments
UNION ALL
SELECT 'order_payments' AS "table", 'payment_value' AS "column", count(*) AS rows, count(*) FILTER (WHERE payment_value IS NULL) AS nulls,
       count(*) FILTER (WHERE payment_value IS NULL) / nullif(count(*), 0) AS null_rate FROM order_payments
UNION ALL
SELECT 'order_reviews' AS "table", 'review_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE review_id IS NULL) AS nulls,
       count(*) FILTER (WHERE review_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'order_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE order_id IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_score' AS "column", count(*) AS rows, count(*) FILTER (WHERE review_score IS NULL) AS nulls,
       count(*) FILTER (WHERE review_score IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_comment_message' AS "column", count(*) AS rows, count(*) FILTER (WHERE review_comment_message IS NULL) AS nulls,
       count(*) FILTER (WHERE review_comment_message IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_creation_date' AS "column", count(*) AS rows, count(*) FILTER (WHERE review_creation_date IS NULL) AS nulls,
       count(*) FILTER (WHERE review_creation_date IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS "table", 'review_answer_timestamp' AS "column", count(*) AS rows, count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS nulls,
       count(*) FILTER (WHERE review_answer_timestamp IS NULL) / nullif(count(*), 0) AS null_rate FROM order_reviews
UNION ALL
SELECT 'products' AS "table", 'product_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE product_id IS NULL) / nullif(count(*), 0) AS null_rate FROM products
UNION ALL
SELECT 'products' AS "table", 'product_category_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_category_name IS NULL) AS nulls,
       count(*) FILTER (WHERE product_category_name IS NULL) / nullif(count(*), 0) AS null_rate FROM products
UNION ALL
SELECT 'products' AS "table", 'product_photos_qty' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_photos_qty IS NULL) AS nulls,
       count(*) FILTER (WHERE product_photos_qty IS NULL) / nullif(count(*), 0) AS null_rate FROM products
UNION ALL
SELECT 'products' AS "table", 'product_weight_g' AS "column", count(*) AS rows, count(*) FILTER (WHERE product_weight_g IS NULL) AS nulls,
       count(*) FILTER (WHERE product_weight_g IS NULL) / nullif(count(*), 0) AS null_rate FROM products
UNION ALL
SELECT 'status:' || coalesce(order_status, 'NULL'), 'order_status', count(*), 0, 0.0 FROM shop_orders GROUP BY order_status
