SELECT DISTINCT * FROM stg_customers
