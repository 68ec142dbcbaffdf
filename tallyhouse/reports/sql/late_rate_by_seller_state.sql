SELECT seller_state, count(*) AS order_count, count(order_delivered_customer_date) AS delivered_orders,
       count(*) FILTER (is_late_delivery) AS late_orders,
       ((20000 * late_orders + order_count) // (2 * order_count) * 0.0001)::DECIMAL(20, 4) AS late_rate
FROM (SELECT DISTINCT order_id, seller_state FROM raw_order_items LEFT JOIN dim_sellers USING (seller_id))
JOIN fct_orders USING (order_id)
GROUP BY seller_state
