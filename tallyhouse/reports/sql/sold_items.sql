SELECT fct_order_items.*, product_category, strftime(order_purchase_timestamp, '%Y-%m') AS year_month
FROM fct_order_items LEFT JOIN dim_products USING (product_id)
WHERE order_status NOT IN ('canceled', 'unavailable')
