WITH shipments AS (
    SELECT seller_id, order_id, count(*) AS items, sum(price + freight_value) AS value,
           min(shipping_limit_date) < max(order_delivered_carrier_date) AS late_dispatch
    FROM distinct_items JOIN distinct_orders USING (order_id) GROUP BY ALL
)
SELECT seller_id, ifnull(sum(items), 0)::BIGINT AS item_count, ifnull(sum(value), 0)::DECIMAL(20, 2) AS item_value,
       count(order_id) AS order_count, count(*) FILTER (order_status = 'canceled') AS canceled_orders,
       count(*) FILTER (late_dispatch) AS late_dispatch_orders, count(*) FILTER (is_late_delivery) AS late_orders,
       count(*) FILTER (review_score BETWEEN 1 AND 5) AS reviewed_orders,
       avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS avg_review_score
FROM dim_sellers LEFT JOIN shipments USING (seller_id) LEFT JOIN fct_orders USING (order_id)
GROUP BY ALL
