WITH first_delta AS (
    SELECT * FROM early_orders WHERE order_purchase_timestamp >=
        (SELECT ifnull(max(order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM distinct_orders)
), first_merge AS (
    FROM first_delta UNION ALL BY NAME FROM distinct_orders ANTI JOIN first_delta USING (order_id)
), second_delta AS (
    SELECT * FROM final_orders WHERE order_purchase_timestamp >=
        (SELECT ifnull(max(order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM first_merge)
), second_merge AS (
    FROM second_delta UNION ALL BY NAME FROM first_merge ANTI JOIN second_delta USING (order_id)
)
SELECT * FROM (WITH distinct_orders AS (FROM second_merge) SELECT * FROM ($fct_orders))
