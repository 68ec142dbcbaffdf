SELECT order_id, customer_id, order_status, nullif(COLUMNS('^order_.*_(?:timestamp|at|date)$'), '')::TIMESTAMP AS '\0'
FROM raw_orders
