SELECT order_id, max(payment_installments) AS max_installments,
       CAST(sum(payment_value) AS DOUBLE) AS payment_total,
       count(*) FILTER (WHERE payment_type = 'credit_card') AS n_credit_card,
       count(*) FILTER (WHERE payment_type = 'boleto') AS n_boleto,
       count(*) FILTER (WHERE payment_type = 'voucher') AS n_voucher,
       count(*) FILTER (WHERE payment_type = 'debit_card') AS n_debit_card
FROM order_payments GROUP BY order_id
