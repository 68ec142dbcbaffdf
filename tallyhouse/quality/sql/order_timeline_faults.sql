WITH gaps AS (
    SELECT order_id,
           date_sub('second', order_approved_at, order_purchase_timestamp) AS approved_before_purchase,
           date_sub('second', order_delivered_carrier_date, order_approved_at) AS carrier_before_approval,
           date_sub('second', order_delivered_customer_date, order_delivered_carrier_date) AS delivered_before_carrier,
           date_sub('second', order_delivered_customer_date, order_purchase_timestamp) AS delivered_before_purchase
    FROM distinct_orders
)
SELECT * FROM gaps UNPIVOT (gap_seconds FOR fault IN (COLUMNS('_before_'))) WHERE gap_seconds > 0
UNION ALL SELECT order_id, 'delivered_without_time', NULL FROM distinct_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'time_without_delivered', NULL FROM distinct_orders
WHERE order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL
