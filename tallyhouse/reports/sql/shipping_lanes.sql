SELECT seller_state, customer_state, sum(items)::BIGINT AS item_count,
       ifnull(sum(freight), 0)::DECIMAL(20, 2) AS freight_value, count(*) AS order_count,
       count(*) FILTER (is_late_delivery) AS late_orders, avg(delivery_days) AS avg_delivery_days
FROM (
    SELECT order_id, seller_state, count(*) AS items, sum(freight_value) AS freight
    FROM distinct_items LEFT JOIN dim_sellers USING (seller_id) GROUP BY ALL
)
JOIN fct_orders USING (order_id)
GROUP BY ALL
