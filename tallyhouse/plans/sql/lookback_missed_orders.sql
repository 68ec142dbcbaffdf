SELECT order_id, if(s.order_id IS NULL, 'missing', 'stale') AS effect, s.order_status AS stored_status,
       u.order_status AS current_status, u.order_purchase_timestamp, ingestion_date,
       date_sub('second', u.order_purchase_timestamp,
                (SELECT ifnull(max(o.order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM stg_orders o))
           AS seconds_before_cutoff
FROM final_orders u LEFT JOIN distinct_orders s USING (order_id)
WHERE (s.order_id IS NULL OR s.order_status IS DISTINCT FROM u.order_status)
  AND (u.order_purchase_timestamp >=
       (SELECT ifnull(max(o.order_purchase_timestamp), '1970-01-01') - INTERVAL 3 DAY FROM stg_orders o)) IS NOT TRUE
