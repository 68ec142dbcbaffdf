WITH days AS (
    SELECT date_day, count(order_id) AS order_count, ifnull(sum(gmv), 0)::DECIMAL(20, 2) AS gmv
    FROM dim_dates LEFT JOIN fct_orders ON order_purchase_timestamp::DATE = date_day GROUP BY ALL
)
SELECT *,
       (SELECT sum(gmv) FROM days WHERE date_day BETWEEN d.date_day - 6 AND d.date_day)::DECIMAL(20, 2) AS gmv_7d,
       (SELECT sum(gmv) FROM days WHERE date_day BETWEEN date_trunc('month', d.date_day) AND d.date_day)
           ::DECIMAL(20, 2) AS gmv_month_to_date,
       (SELECT gmv FROM days WHERE date_day = d.date_day - 7) AS gmv_week_before
FROM days d
