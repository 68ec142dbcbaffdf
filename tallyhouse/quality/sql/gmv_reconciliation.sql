SELECT *, (gmv - item_value + excluded_value)::DECIMAL(20, 2) AS residual
FROM (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
           ifnull(sum(value), 0)::DECIMAL(20, 2) AS item_value,
           ifnull(sum(value) FILTER (order_status IS NULL OR order_status IN ('canceled', 'unavailable')), 0)
               ::DECIMAL(20, 2) AS excluded_value,
           sum(gmv)::DECIMAL(20, 2) AS gmv
    FROM fct_orders
    LEFT JOIN (SELECT order_id, sum(price + freight_value) AS value FROM distinct_items GROUP BY 1) USING (order_id)
    GROUP BY ALL
)
