WITH order_days AS (
    SELECT order_id, customer_id, order_purchase_timestamp::DATE AS day FROM distinct_orders
), landings AS (
    SELECT 'orders' AS source_table, (SELECT count(day) FROM order_days d WHERE d.order_id = r.order_id) AS days
    FROM raw_orders r
    UNION ALL SELECT 'order_items', (SELECT count(day) FROM order_days d WHERE d.order_id = r.order_id)
    FROM raw_order_items r
    UNION ALL SELECT 'order_payments', (SELECT count(day) FROM order_days d WHERE d.order_id = r.order_id)
    FROM raw_order_payments r
    UNION ALL SELECT 'order_reviews', (SELECT count(day) FROM order_days d WHERE d.order_id = r.order_id)
    FROM raw_order_reviews r
    UNION ALL SELECT 'customers', (SELECT count(DISTINCT day) FROM order_days d WHERE d.customer_id = r.customer_id)
    FROM raw_customers r
)
SELECT source_table, count(days) AS source_rows, ifnull(sum(days), 0)::BIGINT AS landed_rows,
       count(*) FILTER (days = 0) AS unlanded_rows, sum(greatest(days - 1, 0))::BIGINT AS extra_rows
FROM (SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews', 'customers']) AS source_table)
LEFT JOIN landings USING (source_table)
GROUP BY ALL
