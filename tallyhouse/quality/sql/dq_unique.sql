SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders' AS model_name, 'order_id' AS column_name, order_id AS key_value FROM stg_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers
    UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products
    UNION ALL SELECT 'stg_sellers', 'seller_id', seller_id FROM stg_sellers
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
