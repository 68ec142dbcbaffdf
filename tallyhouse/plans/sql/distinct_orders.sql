SELECT DISTINCT * FROM stg_orders
