WITH w AS (
  SELECT o.*, b.customer_unique_id AS cu FROM shop_orders o JOIN buyers b ON b.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp >= TIMESTAMP '2018-05-15 00:00:00' - INTERVAL 180 DAY
    AND o.order_purchase_timestamp <= TIMESTAMP '2018-05-15 00:00:00'
),
po AS (
  SELECT order_id, sum(payment_value) AS total,
    sum(payment_value) FILTER (WHERE payment_type = 'credit_card') AS cc, sum(payment_value) FILTER (WHERE payment_type = 'boleto') AS bo,
    sum(payment_value) FILTER (WHERE payment_type = 'voucher') AS vo, sum(payment_value) FILTER (WHERE payment_type = 'debit_card') AS dc,
    avg(payment_installments) AS inst
  FROM order_payments GROUP BY order_id
)
SELECT cu AS customer_unique_id,
  avg(CASE WHEN total > 0 THEN coalesce(cc, 0) / total ELSE 0 END) AS share_credit_card,
  avg(CASE WHEN total > 0 THEN coalesce(bo, 0) / total ELSE 0 END) AS share_boleto,
  avg(CASE WHEN total > 0 THEN coalesce(vo, 0) / total ELSE 0 END) AS share_voucher,
  avg(CASE WHEN total > 0 THEN coalesce(dc, 0) / total ELSE 0 END) AS share_debit_card,
  avg(inst) AS mean_installments
FROM w JOIN po ON po.order_id = w.order_id GROUP BY cu
