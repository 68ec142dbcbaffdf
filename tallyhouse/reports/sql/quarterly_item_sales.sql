SELECT year(order_purchase_timestamp) AS year, quarter(order_purchase_timestamp) AS quarter,
       product_category, seller_state, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       sum(item_total_value)::DECIMAL(20, 2) AS item_value
FROM fct_order_items JOIN dim_products USING (product_id) JOIN dim_sellers USING (seller_id)
WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
