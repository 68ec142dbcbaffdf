SELECT * EXCLUDE (update_id, ingestion_date), strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM final_orders
