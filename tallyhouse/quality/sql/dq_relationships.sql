SELECT *, count(*) AS row_count
FROM (
    SELECT 'stg_orders' AS model_name, 'customer_id' AS column_name, customer_id AS missing_value
    FROM stg_orders ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT 'stg_order_items', 'order_id', order_id
    FROM stg_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL SELECT 'fct_order_items', 'product_id', product_id
    FROM fct_order_items ANTI JOIN raw_products USING (product_id)
    UNION ALL SELECT 'fct_order_items', 'seller_id', seller_id
    FROM fct_order_items ANTI JOIN raw_sellers USING (seller_id)
)
WHERE missing_value IS NOT NULL GROUP BY ALL
