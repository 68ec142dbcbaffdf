SELECT DISTINCT ON (customer_unique_id) customer_unique_id, * EXCLUDE (customer_unique_id)
FROM stg_customers WHERE customer_unique_id IS NOT NULL ORDER BY customer_id
