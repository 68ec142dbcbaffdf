SELECT *, (ntile(4) OVER (ORDER BY gmv DESC, customer_unique_id))::INT AS segment
FROM (
    SELECT customer_unique_id, count(*) AS order_count, sum(gmv)::DECIMAL(20, 2) AS gmv
    FROM fct_orders WHERE customer_unique_id IS NOT NULL GROUP BY ALL
)
