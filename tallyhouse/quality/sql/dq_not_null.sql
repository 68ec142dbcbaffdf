SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, order_id AS row_id
FROM stg_orders WHERE customer_id IS NULL
UNION ALL SELECT 'stg_customers', 'customer_unique_id', customer_id FROM stg_customers WHERE customer_unique_id IS NULL
UNION ALL SELECT 'fct_orders', 'customer_unique_id', order_id FROM fct_orders WHERE customer_unique_id IS NULL
UNION ALL SELECT 'fct_orders', 'order_status', order_id FROM fct_orders WHERE order_status IS NULL
