SELECT order_id, customer_unique_id, order_purchase_timestamp AS changed_at,
       lag(customer_zip_code_prefix) OVER w AS from_zip, lag(customer_city) OVER w AS from_city,
       lag(customer_state) OVER w AS from_state,
       customer_zip_code_prefix AS to_zip, customer_city AS to_city, customer_state AS to_state
FROM dated_purchases
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
QUALIFY row_number() OVER w > 1 AND [from_zip, from_city, from_state] IS DISTINCT FROM [to_zip, to_city, to_state]
