WITH first_delta AS (
    SELECT * FROM (WITH distinct_orders AS (FROM early_orders) SELECT * FROM ($fct_order_items))
    WHERE order_purchase_timestamp >=
        (SELECT ifnull(max(order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM fct_order_items)
), first_merge AS (
    FROM first_delta UNION ALL FROM fct_order_items ANTI JOIN first_delta USING (order_id, order_item_id)
), second_delta AS (
    SELECT * FROM (WITH distinct_orders AS (FROM final_orders) SELECT * FROM ($fct_order_items))
    WHERE order_purchase_timestamp >=
        (SELECT ifnull(max(order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM first_merge)
)
FROM second_delta UNION ALL FROM first_merge ANTI JOIN second_delta USING (order_id, order_item_id)
