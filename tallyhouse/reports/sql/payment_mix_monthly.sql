SELECT year_month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
       ifnull(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_value,
       paid_value / nullif(sum(paid_value) OVER (PARTITION BY year_month), 0) AS month_share,
       count(*) FILTER (payment_installments > 1) AS installment_payments,
       avg(payment_installments) AS avg_installments
FROM stg_order_payments
JOIN (SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month FROM distinct_orders) USING (order_id)
WHERE year_month IS NOT NULL GROUP BY year_month, payment_type
