WITH snapshots AS (
    SELECT DISTINCT ON (customer_unique_id, valid_from)
           customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state, valid_from
    FROM dated_purchases JOIN snapshot_times ON order_purchase_timestamp < valid_from
    ORDER BY customer_id
), changes AS (
    SELECT * FROM snapshots
    QUALIFY [customer_zip_code_prefix, customer_city, customer_state] IS DISTINCT FROM
        lag([customer_zip_code_prefix, customer_city, customer_state])
        OVER (PARTITION BY customer_unique_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to FROM changes
