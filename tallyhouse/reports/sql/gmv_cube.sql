SELECT grouping(year_month, customer_state, primary_payment_type)::INT AS rolled_up,
       year_month, customer_state, primary_payment_type,
       count(*) AS order_count, count(DISTINCT customer_unique_id) AS customer_count,
       count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (is_late_delivery) AS late_orders, sum(gmv)::DECIMAL(20, 2) AS gmv
FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS year_month FROM fct_orders)
GROUP BY CUBE (year_month, customer_state, primary_payment_type) HAVING order_count > 0
