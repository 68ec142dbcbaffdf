-- Every state that an order has been in. The exported one has no update_id.
SELECT DISTINCT update_id, ingestion_date, order_id, customer_id, order_status,
       nullif(COLUMNS('^order_.*_(?:timestamp|at|date)$'), '')::TIMESTAMP AS '\0'
FROM order_updates
UNION ALL BY NAME
SELECT * FROM distinct_orders
