WITH lengths AS (
    SELECT customer_state,
           date_sub('second', order_purchase_timestamp, order_approved_at) AS approval,
           date_sub('second', order_approved_at, order_delivered_carrier_date) AS handover,
           date_sub('second', order_delivered_carrier_date, order_delivered_customer_date) AS transit,
           date_sub('second', order_purchase_timestamp, order_delivered_customer_date) AS total
    FROM distinct_orders LEFT JOIN distinct_customers USING (customer_id)
)
SELECT customer_state, leg, count(*) AS order_count, avg(length) AS mean_seconds,
       list(length ORDER BY length)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(length ORDER BY length)[(count(*) * 90 + 99) // 100] AS p90_seconds,
       list(length ORDER BY length)[(count(*) * 99 + 99) // 100] AS p99_seconds
FROM lengths UNPIVOT (length FOR leg IN (approval, handover, transit, total))
WHERE length >= 0 GROUP BY ALL
