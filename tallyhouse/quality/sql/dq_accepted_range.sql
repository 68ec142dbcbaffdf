SELECT 'stg_order_items' AS model_name, 'price' AS column_name, order_id, order_item_id,
       price::DECIMAL(20, 2) AS bad_value
FROM stg_order_items WHERE price < 0
UNION ALL SELECT 'fct_orders', 'gmv', order_id, NULL, gmv FROM fct_orders WHERE gmv < 0
