WITH recomputed AS (
    WITH distinct_orders AS (FROM final_orders) SELECT * FROM ($fct_orders)
), findings AS (
    SELECT 'stored' AS finding, * FROM fct_orders_incremental
    UNION ALL SELECT 'current', * FROM recomputed
    UNION ALL SELECT if(order_id IN (SELECT order_id FROM fct_orders_incremental), 'stale', 'missing'), *
    FROM (FROM recomputed EXCEPT FROM fct_orders_incremental)
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(*) FILTER (finding = 'stored') AS stored_orders, count(*) FILTER (finding = 'current') AS current_orders,
       count(*) FILTER (finding = 'missing') AS missing_orders, count(*) FILTER (finding = 'stale') AS stale_orders,
       ifnull(sum(gmv) FILTER (finding = 'stored'), 0)::DECIMAL(20, 2) AS stored_gmv,
       ifnull(sum(gmv) FILTER (finding = 'current'), 0)::DECIMAL(20, 2) AS current_gmv
FROM findings GROUP BY ALL
