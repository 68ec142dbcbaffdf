SELECT date_day, customer_state, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE <= date_day) AS overdue_orders
FROM dim_dates
JOIN dated_sales ON order_purchase_timestamp::DATE <= date_day
                AND ifnull(order_delivered_customer_date::DATE, 'infinity') > date_day
GROUP BY ALL
