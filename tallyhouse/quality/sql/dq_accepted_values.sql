SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders' AS model_name, 'order_status' AS column_name, order_status AS bad_value FROM stg_orders
    WHERE order_status NOT IN
        ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
    UNION ALL SELECT 'stg_order_payments', 'payment_type', payment_type FROM stg_order_payments
    WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
    UNION ALL SELECT 'stg_order_reviews', 'review_score', review_score::VARCHAR FROM stg_order_reviews
    WHERE review_score NOT BETWEEN 1 AND 5
)
GROUP BY ALL
