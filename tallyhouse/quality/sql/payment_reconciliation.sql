SELECT order_id, order_status, total_order_value AS order_value, total_payment_value AS paid_value,
       (paid_value - order_value)::DECIMAL(20, 2) AS difference,
       CASE WHEN order_value IS NULL THEN 'no_order_value'
            WHEN paid_value IS NULL THEN 'no_payment'
            WHEN difference > 0.01 THEN 'overpaid'
            WHEN difference < -0.01 THEN 'underpaid' END AS finding
FROM distinct_orders LEFT JOIN int_order_items_agg USING (order_id) LEFT JOIN int_order_payments_agg USING (order_id)
WHERE finding IS NOT NULL
