WITH sales AS (
    SELECT customer_unique_id, order_purchase_timestamp,
           date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id)) AS cohort
    FROM dated_sales WHERE customer_unique_id IS NOT NULL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, order_purchase_timestamp)::INT AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS order_count,
       max(members) AS cohort_size, active_customers / cohort_size AS retention
FROM sales JOIN (SELECT cohort, count(DISTINCT customer_unique_id) AS members FROM sales GROUP BY 1) USING (cohort)
GROUP BY 1, 2
