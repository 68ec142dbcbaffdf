SELECT * FROM distinct_orders JOIN distinct_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
