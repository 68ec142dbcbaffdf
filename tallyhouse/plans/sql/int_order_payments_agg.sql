SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS total_payment_value,
       max(payment_installments) AS max_installments, count(*) AS payment_count,
       first(payment_type ORDER BY payment_value DESC, payment_type DESC NULLS LAST)
           FILTER (payment_value IS NOT NULL) AS primary_payment_type
FROM stg_order_payments GROUP BY ALL
