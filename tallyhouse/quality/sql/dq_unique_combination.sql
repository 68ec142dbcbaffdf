SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_order_items' AS model_name, order_id, order_item_id AS sequence_no FROM stg_order_items
    UNION ALL SELECT 'stg_order_payments', order_id, payment_sequential FROM stg_order_payments
)
GROUP BY ALL HAVING row_count > 1
