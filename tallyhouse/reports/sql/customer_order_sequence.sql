SELECT order_id, customer_unique_id, row_number() OVER w AS order_no, lag(order_id) OVER w AS previous_order_id,
       date_sub('day', lag(order_purchase_timestamp) OVER w, order_purchase_timestamp) AS days_since_previous,
       gmv, (sum(gmv) OVER w)::DECIMAL(20, 2) AS lifetime_gmv
FROM fct_orders WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
