SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, sum(gmv)::DECIMAL(20, 2) AS gmv,
       count(*) AS order_count, count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (is_late_delivery) AS late_orders
FROM fct_orders GROUP BY ALL
