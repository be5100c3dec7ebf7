WITH o AS (
  SELECT o.order_id, b.customer_unique_id AS cu, o.order_purchase_timestamp AS ts,
         coalesce((SELECT CAST(sum(payment_value) AS DOUBLE) FROM order_payments p WHERE p.order_id = o.order_id), 0.0) AS spend,
         (SELECT avg(review_score) FROM order_reviews r WHERE r.order_id = o.order_id) AS score
  FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
), w AS (
  SELECT order_id, ts,
    count(*) OVER prev AS prev_orders,
    coalesce(sum(spend) OVER prev, 0.0) AS prev_spend_total,
    avg(score) OVER prev AS prev_review,
    min(ts) OVER (PARTITION BY cu) AS first_ts,
    lag(ts) OVER (PARTITION BY cu ORDER BY ts, order_id) AS prev_ts
  FROM o
  WINDOW prev AS (PARTITION BY cu ORDER BY ts, order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_id, prev_orders, prev_spend_total,
       coalesce(prev_spend_total / nullif(prev_orders, 0), 0.0) AS prev_spend_mean,
       coalesce(prev_review, 4.0) AS prev_mean_review,
       (epoch_us(ts) - epoch_us(first_ts)) / 86400000000.0 AS days_since_first,
       coalesce((epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0, -1.0) AS days_since_prev
FROM w
