WITH cs AS (
  SELECT b.customer_unique_id, count(*) >= 2 AS is_repeat
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
    AND o.order_estimated_delivery_date IS NOT NULL
  GROUP BY b.customer_unique_id
), ranked AS (
  SELECT b.customer_unique_id, o.*,
         row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS rn
  FROM shop_orders o JOIN buyers b ON o.customer_id = b.customer_id
), firsts AS (
  SELECT customer_unique_id,
         CASE WHEN order_status = 'canceled' THEN 'canceled'
              WHEN order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
                   AND order_estimated_delivery_date IS NOT NULL
                   AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
              ELSE 'on_time' END AS experience
  FROM ranked WHERE rn = 1
)
SELECT experience, count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeaters,
       100.0 * count(*) FILTER (WHERE is_repeat) / count(*) AS repeat_pct
FROM cs JOIN firsts USING (customer_unique_id)
GROUP BY experience
