SELECT order_id, order_item_id::INT AS order_item_id, product_id, seller_id,
       nullif(shipping_limit_date, '')::TIMESTAMP AS shipping_limit_date,
       price::DECIMAL(10, 2) AS price, freight_value::DECIMAL(10, 2) AS freight_value
FROM raw_order_items
