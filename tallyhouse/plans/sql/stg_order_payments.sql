SELECT order_id, payment_sequential::INT AS payment_sequential, payment_type,
       payment_installments::INT AS payment_installments, payment_value::DECIMAL(10, 2) AS payment_value
FROM raw_order_payments
