SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, order_purchase_timestamp,
       price, freight_value, (price + freight_value)::DECIMAL(11, 2) AS item_total_value
FROM distinct_items JOIN distinct_orders USING (order_id)
