SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_unique_id, (DATE '2018-04-01' - max(order_purchase_timestamp)::DATE)::INT AS recency_days,
           count(*) AS frequency, sum(gmv)::DECIMAL(20, 2) AS monetary
    FROM dated_sales WHERE customer_unique_id IS NOT NULL GROUP BY ALL
)
