SELECT payment_type, count(*) AS payments, CAST(sum(payment_value) AS DOUBLE) AS value,
       CAST(sum(payment_value) AS DOUBLE) / nullif(CAST(sum(sum(payment_value)) OVER () AS DOUBLE), 0) AS value_share,
       count(DISTINCT order_id) AS orders, avg(payment_installments) AS mean_installments
FROM order_payments GROUP BY payment_type
