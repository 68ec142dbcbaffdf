SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
            WHEN NOT is_late_delivery THEN 'on_time'
            WHEN order_delivered_customer_date <= order_estimated_delivery_date + INTERVAL 72 HOUR THEN 'late_3d'
            WHEN order_delivered_customer_date <= order_estimated_delivery_date + INTERVAL 168 HOUR THEN 'late_7d'
            ELSE 'late_more' END AS delay_group,
       count(*) AS order_count, count(*) FILTER (review_score BETWEEN 1 AND 5) AS reviewed_orders,
       count(*) FILTER (review_score IN (1, 2)) AS low_score_orders,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score
FROM fct_orders GROUP BY ALL
